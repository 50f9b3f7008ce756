"""Apply edits to a stored catalog and propagate the changes to a stored master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.layout import MASTER
from masterloom.operators.articles import ARTICLE_KEY, with_article_key
from masterloom.operators.changes import describe_changes, pair_tables
from masterloom.operators.dedupe import keep_first
from masterloom.schemas import CATALOG, EDITS, Schema, create_empty_df
from masterloom.sinks.merge_table import MergeTable
from masterloom.sinks.reports import write_report
from masterloom.sinks.state import compute_content_id
from masterloom.workspace import Measured, stage

REVISED_MASTER: Schema = {
    ARTICLE_KEY: "string",
    **MASTER,
    "revision": "int",
    "removed": "boolean",
}


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each catalog row. Unedited rows rank last."""
    return keep_first(edits, ["src_row"], [F.desc("edited_at"), F.desc("edit_id")])


def apply_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the catalog with ``edits`` applied. Each edit upserts or deletes an entire row."""
    latest = stage(latest_edits(edits)).rows
    return catalog.join(latest, "src_row", "anti").unionByName(_drop_tombstones(latest))


class StoredCatalog:
    """A persisted catalog with idempotent, order-independent merges of edit batches.

    Each row stores its latest edit, and deleted rows are retained as tombstones, so a late-arriving
    older edit cannot overwrite a newer one or restore a deleted row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeTable(
            spark, f"{root}/catalog", EDITS, ["src_row"], latest_edits
        )

    def load(self, catalog: DataFrame, content: str | None = None) -> None:
        """Store the unedited catalog. Reloading the same catalog preserves its existing edits."""
        empty_edits = create_empty_df(catalog.sparkSession, EDITS)
        rows = catalog.withColumn("is_delete", F.lit(False))
        unedited = rows.unionByName(empty_edits, allowMissingColumns=True)
        self.table.load(unedited, content or compute_content_id(catalog))

    def merge(self, edits: DataFrame, batch_id: int | None = None) -> None:
        """Merge one batch of edits."""
        self.table.merge(edits, batch_id)

    def merge_in_batches(self, edits: DataFrame, num_batches: int) -> None:
        """Merge a backlog of edits in arrival order, in batches of roughly equal size."""
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            edits.approxQuantile("edit_id", probabilities, 0.01)
            if probabilities
            else []
        )
        for boundary in boundaries:
            self.merge(edits.filter(F.col("edit_id") < boundary))
            edits = edits.filter(F.col("edit_id") >= boundary)
        self.merge(edits)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current catalog, or the snapshot preceding batch ``before``."""
        return _drop_tombstones(self.table.read(before))

    def look_up(
        self, lookup_keys: DataFrame | Measured, before: int | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` matching one of the distinct rows in ``lookup_keys``."""
        return _drop_tombstones(self.table.look_up(lookup_keys, before))


class StoredMaster:
    """A persisted master updated incrementally with change sets instead of full rewrites."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.table = MergeTable(
            spark,
            f"{root}/current_master",
            REVISED_MASTER,
            [ARTICLE_KEY],
            latest_revision,
        )

    def load(self, master: DataFrame) -> None:
        """Initialize the table from ``master``, overwriting any existing data."""
        metadata_columns = {"revision": F.lit(0), "removed": F.lit(False)}
        self.table.replace(_ensure_article_key(master).withColumns(metadata_columns))

    def refresh(self, rebuilt: DataFrame) -> DataFrame:
        """Update the stored master to match ``rebuilt`` and return the applied change set.

        A full diff is needed because one edit can promote a duplicate row, renumber groups or
        change a most frequent value, affecting articles that were not edited.
        """
        revision = self.table.next_batch()
        old = _ensure_article_key(self.read())
        new = _ensure_article_key(rebuilt)
        diff = describe_changes(
            pair_tables(old, new, ARTICLE_KEY), list(MASTER)
        ).selectExpr(
            "coalesce(new.supplier_aid, old.supplier_aid) AS supplier_aid",
            "change_type",
            "changed_columns",
            "old.price AS old_price",
            "new.price AS new_price",
            "coalesce(new, old) AS article",
        )
        changes = write_report(diff, self.root, f"master_changes/revision={revision}")
        metadata_exprs = (
            f"{revision} AS revision",
            "change_type = 'removed' AS removed",
        )
        self.table.merge(
            changes.selectExpr("article.*", *metadata_exprs), revision, unique=True
        )
        return changes.drop("article")

    def read(self) -> DataFrame:
        """Return the 62 master columns for the current articles."""
        return (
            self.table.read()
            .filter("NOT removed")
            .drop(ARTICLE_KEY, "revision", "removed")
        )


def latest_revision(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``revision`` for each article."""
    return keep_first(rows, [ARTICLE_KEY], [F.desc("revision")])


def _ensure_article_key(master: DataFrame) -> DataFrame:
    """Add the article key if missing. Reusing it preserves partitioning and avoids a shuffle."""
    if ARTICLE_KEY not in master.columns:
        master = with_article_key(master, "supplier_aid")
    return master.selectExpr(ARTICLE_KEY, *MASTER)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_delete").selectExpr(*CATALOG)
