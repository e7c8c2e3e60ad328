"""Writers for published results.

Every run of a job writes into its own new folder, `<root>/<job>/run=<UTC
start time>-<random suffix>`, and never overwrites: earlier runs stay as
they are. Writes are distributed Spark writes, so nothing passes through the
driver.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_folder(root: str, job: str, started: datetime | None = None) -> str:
    """A fresh, sortable run folder for `job` below `root`.

    The time stamp is UTC and has no colons, so it is valid on every file
    system; the suffix keeps two runs started in the same microsecond apart.
    """
    started = started or datetime.now(timezone.utc)
    stamp = started.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"


def write_json(df: DataFrame, path: str) -> str:
    """JSON-lines records with named fields; decimals are written as exact numbers."""
    df.write.mode("errorifexists").json(path)
    return path


# NULL marker of published CSV files, as in Hive text tables; '' is written as `""`.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header. Spaces around values are kept, NULL is `\\N`, '' is `""`."""
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def positional_record(key: str, values: list[str]) -> F.Column:
    """JSON text `[key, [v1, v2, ...]]` of one row, the positional record shape."""
    key_json = F.regexp_extract(F.to_json(F.array(F.col(key))), r"^\[(.*)\]$", 1)
    value_json = F.to_json(F.array(*[F.col(v) for v in values]))
    return F.concat(F.lit("["), key_json, F.lit(","), value_json, F.lit("]"))


def write_positional_array(df: DataFrame, path: str, key: str, values: list[str]) -> str:
    """Saves a keyed result as one JSON array of `[key, [values...]]` records.

    The format is one text per result, built in one task, so it suits results
    bounded by their key, such as one row per month; `write_json` writes
    results of any size in parallel. Records are sorted by their text so the
    file is reproducible.
    """
    text = df.select(positional_record(key, values).alias("record")).agg(
        F.concat(F.lit("["), F.array_join(F.array_sort(F.collect_list("record")), ", "),
                 F.lit("]")).alias("value"))
    text.write.mode("errorifexists").text(path)
    return path

