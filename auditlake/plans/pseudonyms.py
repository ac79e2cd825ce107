"""Copies of the tables in which people's names are replaced by pseudonyms.

A pseudonym is the HMAC-SHA-256 of the trimmed name under a secret text. It
depends on nothing else, so a person has the same pseudonym in every table and
every run with that secret, and nobody can work it out from the name without it.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, functions as F

from auditlake.functions import trim_text
from auditlake.sources import parquet_sink, run_concurrently

# Columns that hold a person's name: the table, the column and the name of its
# row count in the list of people.
NAME_COLUMNS = [
    ("auditable_entities", "owner", "entity_rows"),
    ("auditors", "auditor_name", "auditor_rows"),
    ("auditors", "manager", "manager_rows"),
    ("findings", "owner", "finding_rows"),
    ("finding_updates", "owner", "change_rows"),
]

# Columns that identify a person in another way and are emptied.
EMPTIED_COLUMNS = [("auditors", "email")]

# SHA-256 works on blocks of this many bytes.
BLOCK = 64


def pseudonym(name: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a name as lower-case hex; NULL stays NULL.

    The key stands in the query plan. Keep event logs and printed plans of
    jobs that use it as safe as the secret itself."""
    key = secret.encode()
    if not key:
        raise ValueError("the secret must not be empty")
    key = (sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))), 256)


def pseudonymised(rows: DataFrame, table: str, secret: str) -> DataFrame:
    """Rows of ``table`` with pseudonyms for names and without mail addresses.
    NULL and names that are empty once trimmed stay as they are."""
    names = {c: F.when(trim_text(c) != "", pseudonym(trim_text(c), secret)).otherwise(F.col(c))
             for t, c, _ in NAME_COLUMNS if t == table}
    emptied = {c: F.lit(None).cast("string") for t, c in EMPTIED_COLUMNS if t == table}
    return rows.withColumns(names | emptied)


def people(tables: dict[str, DataFrame], secret: str) -> DataFrame:
    """Every person with their pseudonym and the rows that name them, per
    column. A busy name is counted where its rows are before it moves."""
    named = reduce(DataFrame.unionByName, [
        tables[t].select(trim_text(c).alias("person_name"), F.lit(rows).alias("counted_as")) for t, c, rows in NAME_COLUMNS])
    counts = [F.count_if(F.col("counted_as") == rows).alias(rows) for _, _, rows in NAME_COLUMNS]
    return (named.where(F.col("person_name") != "").groupBy("person_name").agg(*counts)
            .select("person_name", pseudonym(F.col("person_name"), secret).alias("pseudonym"), *[r for _, _, r in NAME_COLUMNS]))


def pseudonymised_lake(tables: dict[str, DataFrame], copies: str, people_path: str, secret: str) -> DataFrame:
    """Write a pseudonymised copy of every table to ``<copies>/<table>.parquet``
    and the list of people to ``people_path``, and return that list.

    The list leads back from pseudonyms to names, so it must lie outside the
    folder of the copies."""
    if f"{people_path.rstrip('/')}/".startswith(f"{copies.rstrip('/')}/"):
        raise ValueError("the list of people must not lie among the copies")
    run_concurrently({t: (lambda t=t: parquet_sink(pseudonymised(tables[t], t, secret), f"{copies}/{t}.parquet"))
                      for t in tables})
    found = people(tables, secret)
    parquet_sink(found, people_path)
    return found.sparkSession.read.parquet(people_path)
