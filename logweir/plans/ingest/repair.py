"""Repair quarantined lines in a typed access-log table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.plans.ingest import typed_tables
from logweir.sources import access_log
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.scratch import create_scratch_folder

# Placeholders for the referer and user agent, which the Common Log Format omits.
_MISSING_FIELDS = ' "-" "-"'


def repaired(line: Column | str) -> Column:
    """Strip trailing spaces and newlines, then append the missing fields if still invalid."""
    trimmed = F.rtrim(line, F.lit(" \r\n"))
    is_valid = trimmed.rlike(rf"\A{access_log.LINE_PATTERN}\z")
    return F.when(is_valid, trimmed).otherwise(
        F.concat(trimmed, F.lit(_MISSING_FIELDS))
    )


def replay_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Repair and upsert invalid lines where possible, and return all rows with their ``outcome``.

    Only hourly partitions with repaired lines are rewritten. The operation is idempotent and safe
    to rerun after an interruption.
    """
    table = typed_tables.open_access_log_table(spark, path)
    table.recover()
    quarantined = typed_tables.read_invalid_lines(spark, path)
    reparsed = typed_tables.to_typed_lines(
        quarantined.withColumn("line", repaired("line"))
    )
    table.merge(reparsed.filter("is_valid").withColumn("is_repaired", F.lit(True)))

    outcome = F.when(F.col("is_repaired"), "repaired").when(F.col("is_valid"), "valid")
    labelled = table.read().withColumn("is_valid", outcome.otherwise("rejected"))
    return labelled.withColumnRenamed("is_valid", "outcome").drop("is_repaired", "line")


def load_and_repair_access_log(lines: DataFrame, path: str) -> DataFrame:
    """Load access-log lines into a typed table, then repair quarantined lines where possible."""
    typed_tables.write_access_log_table(lines, path)
    return replay_quarantine(lines.sparkSession, path)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored access log into a typed table, marking lines valid, repaired or rejected."""
    lines = ACCESS_LINES.read(spark, data_dir)
    return load_and_repair_access_log(
        lines, create_scratch_folder(spark, "repaired-log")
    )
