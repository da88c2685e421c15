"""Shop analytics for page views, cart adds and sales."""
