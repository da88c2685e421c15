"""Word counts over free text: per batch, per sliding window and as running state."""
