"""A warehouse kept as Parquet folders, with one log that says which of them count.

Parquet has no transactions, and a plan cannot overwrite a path it is reading.  So every write
goes to a new folder, and nobody sees it until a commit names it.  A commit is one small file
(``_commits/<number>.json``) with the whole state after it:

* ``tables``: the current folder of each table, or its folders where rows were only added,
* ``fact``: the folder that the fact starts from (none: its seed) and the batches appended since,
* ``progress``: how far each feed has been loaded.

New members, fact rows and progress of a load thus appear together.  A job that dies half-way
leaves only folders that no reader follows, and readers open one file however old the warehouse is.
One job at a time writes; a second one fails when it commits the same number.

Until a table is first written here, reads fall back to a seed folder holding
``<table>.parquet`` (the warehouse as it existed before this store took over).
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.schema import FACT, FACT_COLUMNS, FACT_SCHEMA
from shelfmark.sources import fs
from shelfmark.sources.tables import read_table


# In a table's list of folders: the table as it was before this store.
SEED = "seed"
# A table with more folders than this is written anew when rows are added.
MOST_FOLDERS = 50


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seed_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_root = seed_root

    # -- the log --------------------------------------------------------------
    def _last_commit(self) -> int:
        names = fs.list_children(self.spark, f"{self.root}/_commits")
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def state(self) -> dict:
        last = self._last_commit()
        if not last:
            return {"tables": {}, "fact": {"base": None, "batches": []}, "progress": {}}
        return json.loads(fs.read_text(self.spark, f"{self.root}/_commits/{last:012d}.json"))

    def commit(self, tables: dict[str, str] | None = None, batch: str | None = None, replace: bool = False, progress: dict | None = None) -> None:
        """Make written folders count, all at once: new versions of tables, and a fact batch that is
        appended or, with ``replace``, becomes the whole fact."""
        last, state = self._last_commit(), self.state()
        state["tables"] |= tables or {}
        state["progress"] |= progress or {}
        if replace:
            state["fact"] = {"base": batch or "", "batches": []}
        elif batch:
            state["fact"]["batches"].append(batch)
        fs.write_new(self.spark, f"{self.root}/_commits/{last + 1:012d}.json", json.dumps(state))

    def progress(self) -> dict:
        return self.state()["progress"]

    # -- tables ---------------------------------------------------------------
    def latest_version(self, name: str) -> str | list[str] | None:
        """The folder or folders, under the root, that hold the table now."""
        return self.state()["tables"].get(name)

    def has_seed(self, name: str) -> bool:
        return bool(self.seed_root) and fs.exists(self.spark, f"{self.seed_root}/{name}.parquet")

    def open(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def read(self, name: str) -> DataFrame:
        """The current version of a table, else its seed."""
        if name == FACT:
            return self.read_fact()
        folder = self.latest_version(name)
        if isinstance(folder, list):
            return self.open_parts(name, folder)
        if folder is not None:
            return self.open(folder)
        if self.has_seed(name):
            return read_table(self.spark, self.seed_root, name)
        raise FileNotFoundError(f"table {name} has no version under {self.root} and no seed")

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of ``name``, which a commit can then name."""
        folder = f"{name}/v={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return folder

    def add_rows(self, name: str, rows: DataFrame) -> str | list[str]:
        """Write only ``rows``, which are new to the table; returns what a commit can then name."""
        current = self.latest_version(name) or [SEED]
        current = current if isinstance(current, list) else [current]
        if len(current) >= MOST_FOLDERS:
            return self.write(name, self.read(name).select(rows.columns).unionByName(rows))
        return [*current, self.write(name, rows)]

    def open_parts(self, name: str, folders: list[str]) -> DataFrame:
        """A table from the folders that :meth:`add_rows` names."""
        rows = self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders if f != SEED])
        return read_table(self.spark, self.seed_root, name).select(rows.columns).unionByName(rows) if SEED in folders else rows

    def write_version(self, name: str, df: DataFrame) -> str:
        """Write and commit ``df`` as the new version of ``name``; returns its path."""
        folder = self.write(name, df)
        self.commit(tables={name: folder})
        return f"{self.root}/{folder}"

    # -- the fact ---------------------------------------------------------------
    def write_candidates(self, candidates: DataFrame, batch_id: str) -> tuple[DataFrame, str | None]:
        """Write the candidates of a load once, accepted ones apart from rejected ones.

        Returns them as written, and the folder of the accepted ones (none if there are none), which
        is the fact batch as it stands.
        """
        folder = f"{FACT}/batch={batch_id}"
        split = candidates.withColumn("accepted", F.col("reject_reason").isNull())
        # Sorted by day, a large file has parts that a filter on the day can skip.
        split.sortWithinPartitions("accepted", "date_key").write.mode("errorifexists").partitionBy("accepted").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(split.schema).parquet(f"{self.root}/{folder}")
        accepted = f"{folder}/accepted=true"
        return written, accepted if fs.exists(self.spark, f"{self.root}/{accepted}") else None

    def fact_batches(self, kind: str = "") -> list[str]:
        """Folders appended to the fact since it was last replaced, of loads whose id starts with ``kind``."""
        return [b for b in self.state()["fact"]["batches"] if b.startswith(f"{FACT}/batch={kind}")]

    def read_batches(self, folders: list[str]) -> DataFrame:
        """Fact rows of these folders, in one scan."""
        if not folders:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return self.spark.read.schema(FACT_SCHEMA).parquet(*[f"{self.root}/{b}" for b in folders])

    def read_fact(self) -> DataFrame:
        base = self.state()["fact"]["base"]
        parts = [self.read_batches([*([base] if base else []), *self.fact_batches()])]
        if base is None and self.has_seed(FACT):
            parts.append(read_table(self.spark, self.seed_root, FACT).select(*FACT_COLUMNS))
        return reduce(DataFrame.unionByName, parts)

    def write_audit(self, name: str, df: DataFrame, batch_id: str) -> str:
        """Write an audit or quarantine table for one load run."""
        path = f"{self.root}/{name}/batch={batch_id}"
        df.write.mode("errorifexists").parquet(path)
        return path
