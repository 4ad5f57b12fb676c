"""Output tables written by the jobs."""

from pyspark.sql import SparkSession

from ledgerwright.sources.tables import StoredTable


class Outputs:
    """The tables under an output folder. Jobs that use the same folder share these tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_table(name: str, *key_columns: str) -> StoredTable:
            return StoredTable(spark, f"{folder}/{name}", key_columns)

        self.spark = spark
        self.folder = folder
        self.issues = make_table("issues")
        self.lines = make_table("invoice_lines")
        self.worklists = make_table("worklists")
        self.outbox = make_table("outbox")
        self.summary = make_table("run_summary")
        self.branch_summaries = make_table("branch_summaries")
        self.updates = make_table("updates")
        self.conflicts = make_table("conflicts")
        self.refusals = make_table("refused_corrections")
        self.defects = make_table("defects")
        self.account_history = make_table("account_history")
        self.monthly_sketches = make_table("monthly_sketches")
        self.exported_lines = make_table("exported_lines", "record_id")
        self.quarantine = make_table("quarantine", "record_id")
