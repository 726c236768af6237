"""A persistent index for approximate nearest neighbour search over documents.

Documents are assigned to cells around k-means centroids. While an embedding dimension has too many centroids, they are
clustered again to form the next level. A query starts at the top level and descends through its nearest cells, so
build time is linear in the number of documents and query time is logarithmic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count as counting

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.centres import shard_of, with_cells
from millrace.operators.nearest import nearest_within_cells, usable_vectors
from millrace.sources.journal import Journal
from millrace.workspace import materialize, store

# Number of partition directories per level, so that small query batches can prune most of them.
NUM_FOLDERS = 1024

_CENTRE_SCHEMA = (
    "child string, embedding array<float>, width int, cell string, folder int"
)


def _folder() -> Column:
    return F.pmod(F.hash(shard_of("cell")), F.lit(NUM_FOLDERS)).alias("folder")


def _top_level_cell_id() -> Column:
    return F.format_string("top-%d/0", "width")


@dataclass(frozen=True)
class VectorIndex:
    """An index stored in a directory. Level 0 holds documents; each higher level holds the centroids of the one below.

    A new build is written alongside the previous one and becomes active only once it is complete.
    """

    spark: SparkSession
    folder: str

    def build(
        self,
        documents_df: DataFrame,
        keys: Sequence[str],
        shard_rows: int = 16_384,
        top_centres: int = 1024,
    ) -> "VectorIndex":
        """Index all documents with a valid ``embedding``. The build is deterministic."""
        if min(shard_rows, top_centres) < 16:
            raise ValueError(
                "Shards and the top need room for 16 vectors, or the levels would not shrink."
            )
        journal = self._builds()
        build_no = journal.last_number() + 1
        vectors_df = usable_vectors(documents_df.select(*keys, "embedding"))
        leaf_df = level_df = self._store(
            with_cells(vectors_df, keys, shard_rows), build_no, 0
        )
        for level in counting(1):
            centroids_df = level_df.filter("centre IS NOT NULL").selectExpr(
                "cell AS child", "centre AS embedding", "width"
            )
            over_limit_df = (
                centroids_df.groupBy("width")
                .count()
                .filter(F.col("count") > top_centres)
            )
            top_level_df = centroids_df.join(
                over_limit_df, "width", "left_anti"
            ).withColumn("cell", _top_level_cell_id())
            if over_limit_df.isEmpty():
                self._store(top_level_df, build_no, level)
                break
            clustered_df = with_cells(
                centroids_df.join(over_limit_df, "width", "left_semi"),
                ["child"],
                shard_rows,
            )
            level_df = self._store(
                clustered_df.unionByName(top_level_df, allowMissingColumns=True),
                build_no,
                level,
            )
        journal.write(
            build_no,
            {
                "top_level": level,
                "keys": keys,
                "schema": leaf_df.drop("centre").schema.jsonValue(),
            },
        )
        return self

    def search(self, queries_df: DataFrame, top_k: int, probes: int = 16) -> DataFrame:
        """Return the approximate ``top_k`` nearest documents per query, with exact similarity scores.

        At each level, a query probes its ``max(probes, top_k)`` nearest cells.
        """
        journal = self._builds()
        build_no = journal.last_number()
        metadata = journal.read(build_no)
        valid_queries_df = usable_vectors(queries_df.select("query_id", "embedding"))
        probes_df = top_probes_df = valid_queries_df.withColumn(
            "cell", _top_level_cell_id()
        )
        for level in range(metadata["top_level"], 0, -1):
            centroids_df = self._visited(probes_df, build_no, level, _CENTRE_SCHEMA)
            nearest_df = nearest_within_cells(
                probes_df, centroids_df, ["child"], max(probes, top_k)
            )
            child_probes_df = valid_queries_df.join(
                nearest_df.selectExpr("query_id", "child AS cell"), "query_id"
            )
            probes_df = materialize(
                (
                    child_probes_df.unionByName(top_probes_df)
                    if level > 1
                    else child_probes_df
                ),
                "visits",
            )
        documents_df = self._visited(
            probes_df, build_no, 0, StructType.fromJson(metadata["schema"])
        )
        return nearest_within_cells(probes_df, documents_df, metadata["keys"], top_k)

    def _builds(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/builds")

    def _level_folder(self, build_no: int, level: int) -> str:
        return f"{self.folder}/build_{build_no}/level_{level}"

    def _store(self, df: DataFrame, build_no: int, level: int) -> DataFrame:
        sorted_df = (
            df.select("*", _folder())
            .hint("rebalance", "folder")
            .sortWithinPartitions("folder", "cell")
        )
        return store(
            sorted_df, self._level_folder(build_no, level), partition_by=["folder"]
        )

    def _visited(
        self, probes_df: DataFrame, build_no: int, level: int, schema: StructType | str
    ) -> DataFrame:
        partitions = [
            partition
            for (partition,) in probes_df.select(_folder()).distinct().collect()
        ]
        level_df = self.spark.read.schema(schema).parquet(
            self._level_folder(build_no, level)
        )
        return level_df.filter(F.col("folder").isin(partitions)).drop("folder")
