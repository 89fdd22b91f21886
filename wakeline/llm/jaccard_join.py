"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose gives the intersection size of every document
pair. Bounds derived from the set sizes and the threshold t prune the parts of that product that cannot contain a link:

1. A row of size n must share t * n shingles with another row. Rows that provably cannot are dropped, as are columns
   with a single entry. Rows that are then identical are merged, which collapses duplicates and templated documents.
2. Prefix filtering: with columns in ascending frequency order, two linked rows share a column within the first
   n - t * n + 1 of each. Rows are blocked by their most frequent prefix column, so any number of near-duplicates fall
   into a few blocks. Only blocks that share a prefix column and have compatible set sizes are multiplied.
3. Large blocks are split into tiles. Each task multiplies two tiles, accumulating overlap counts over column panels,
   discards pairs with an overlap below t / (1 + t) times the sum of their sizes, and emits one row per linked row.

Shingles are compared by 64-bit hash. No sampling or capping is applied.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from wakeline.errors import InputError
from wakeline.llm.components import LINK_STATS_SCHEMA, LinkAccumulator, merge_link_stats
from wakeline.llm.corpus import text_digest, sanitise_text
from wakeline.llm.frames import (
    prepare_lookup,
    pack_row,
    materialise_with_cleanup,
    unpack_row,
)
from wakeline.llm.shingle_sets import private_shingle_counts, shingle_count, shingle_set
from wakeline.llm.workers import prepare_workers
from wakeline.partitioning import repartition_by_keys
from wakeline.sources.scratch import materialise

PANEL_COLUMNS = 2048

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard join.

    Documents are linked if ``100 * intersection >= percent * union``. Tile sizes affect only partitioning.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_rows: int = 1024
    tile_entries: int = 2**19

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_rows, self.tile_entries) < 1
            or not 0 < self.percent <= 100
        ):
            raise InputError(
                f"sizes must be positive and percent from 1 to 100: {self}"
            )

    def links(
        self, overlap: ColumnOrArray, size: ColumnOrArray, other_size: ColumnOrArray
    ) -> ColumnOrArray:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def find_jaccard_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Texts are tokenised on ASCII whitespace, with A to Z lowercased. Each is represented by its set of shingles, or by
    its whole word sequence if that is shorter than a shingle. ``n_links`` is the number of other directly linked rows,
    and ``component_id`` is the smallest id in the connected component. The threshold is inclusive.

    Texts that are null or contain no words have an empty set and are never linked; long texts are not truncated. Rows
    are compared by text, not id: duplicate rows are linked to each other, and rows with a null id are linked as usual.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored. Empty input produces
    an empty result.
    """
    return _assign_components(docs, settings).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("group_first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per ``find_jaccard_groups`` component, preserving all columns regardless of their names.

    The row with the smallest id is kept. Ties between equal or null ids are broken by text digest, then by a hash of
    the whole row. Texts without words belong to no group and are always kept.
    """
    duplicate_keys = (
        _assign_components(docs, settings)
        .filter("n_links > 0")
        .groupBy(_row_key(col("digest")).alias("key"), "group_first")
        .count()
        .select("key", (col("key") == col("group_first")).alias("is_first"), "count")
        .filter("NOT is_first OR count > 1")
    )
    joined = docs.select(pack_row(), _row_key(text_digest()).alias("key")).join(
        prepare_lookup(duplicate_keys), "key", "left"
    )
    lowest_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduplicated_representatives = (
        joined.filter("is_first").groupBy("key").agg(lowest_hash_row)
    )
    return unpack_row(joined.filter("is_first IS NULL")).union(
        unpack_row(deduplicated_representatives)
    )


def _row_key(digest: Column) -> Column:
    """Build a sort key that orders rows by id (nulls last), then by text digest."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")
    )


def _assign_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``size``, ``n_links`` and the smallest row key in its component."""
    prepare_workers(docs.sparkSession)
    corpus = docs.select(
        "doc_id", sanitise_text().alias("text"), text_digest().alias("digest")
    )

    def build_components() -> DataFrame:
        size = shingle_count(col("text"), settings.shingle_words)
        rows = materialise(corpus.select("doc_id", "digest", size.alias("size")))
        row_key = _row_key(col("digest"))
        texts = materialise(
            rows.filter("size > 0")
            .groupBy("digest", "size")
            .agg(count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
            .withColumn("text_no", monotonically_increasing_id())
        ).withColumn("first", row_key)
        links = _compute_text_links(
            _encode_shared_shingles(
                corpus, _filter_candidate_texts(corpus, texts, settings), settings
            ),
            settings,
        )
        link_stats = texts.join(links, "text_no", "left").select(
            "digest",
            (col("copies") - 1 + coalesce("other_links", lit(0))).alias("n_links"),
            coalesce("group_first", "first").alias("group_first"),
        )
        return rows.join(
            materialise(link_stats.filter("n_links > 0")), "digest", "left"
        ).withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "group_first": coalesce("group_first", row_key),
            }
        )

    return materialise_with_cleanup(docs.sparkSession, build_components)


def _filter_candidate_texts(
    corpus: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Drop distinct texts that provably have too many private (unshared) shingles to match another text.

    A private fraction above 1 - t rules out a match, so checking twice that fraction of columns resolves most texts.
    """
    owner_hash = xxhash64("digest")
    n_entries = texts.agg(F.sum("size")).first()[0] or 0
    fraction = min(1.0, 2 * (101 - settings.percent) / 100)
    private_counts = private_shingle_counts(
        corpus.withColumn("owner", owner_hash),
        settings.shingle_words,
        fraction,
        n_entries,
    )
    # Ignore the count if two texts collide on the 64-bit owner hash, since it cannot be attributed to either.
    min_private_count = when(
        count("*").over(Window.partitionBy("owner")) == 1, col("n_private")
    )
    return (
        texts.withColumn("owner", owner_hash)
        .join(private_counts, "owner", "left")
        .withColumn("shared_at_most", col("size") - coalesce(min_private_count, lit(0)))
        .filter(100 * col("shared_at_most") >= settings.percent * col("size"))
        .select("digest", "text_no", "size", "copies", "first")
    )


def _encode_shared_shingles(
    corpus: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Encode each text's shared shingles as ``columns``, rarest first, and drop texts with too few to match."""
    texts = materialise(texts)
    deduplicated_texts = corpus.join(
        prepare_lookup(texts.select("digest", "text_no")), "digest"
    ).dropDuplicates(["text_no"])
    entries = deduplicated_texts.select(
        "text_no",
        explode(shingle_set(col("text"), settings.shingle_words)).alias("shingle"),
    )
    shared_shingles = materialise(
        entries.groupBy("shingle")
        .count()
        .filter("count > 1")
        .withColumn("column", monotonically_increasing_id())
    )
    return (
        entries.join(shared_shingles, "shingle")
        .repartition("text_no")
        .groupBy("text_no")
        .agg(
            sort_array(collect_list(struct("count", "column")))["column"].alias(
                "columns"
            )
        )
        .join(texts.drop("digest"), "text_no")
        .filter(
            lit(100).cast("long") * F.size("columns") >= settings.percent * col("size")
        )
    )


def _compute_text_links(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``other_links`` (a row count) and ``group_first`` for each ``text_no`` linked to another text.

    Texts with the same size and shared columns are merged into one node of the product. They have the same neighbours,
    and any two of them intersect in exactly those columns.
    """
    texts = materialise(
        texts.withColumn(
            "pattern", unhex(sha2(to_json(struct("size", "columns")), 256))
        )
    )
    size = col("size")
    nodes = materialise(
        texts.groupBy("pattern", "size")
        .agg(
            F.min("text_no").alias("node"),
            F.sum("copies").alias("weight"),
            F.min("first").alias("first"),
            first("columns").alias("columns"),
        )
        .withColumn(
            "links_within", settings.links(F.size("columns").cast("long"), size, size)
        )
    )
    groups = nodes.join(
        merge_link_stats(_join_tiles(nodes, settings), nodes), "node", "left"
    )
    linked_nodes = groups.filter("links_within OR reach > 0").select(
        "pattern",
        "weight",
        "links_within",
        "reach",
        coalesce("group_first", "first").alias("group_first"),
    )
    intra_node_links = when(
        col("links_within"), col("weight") - col("copies")
    ).otherwise(0)
    return texts.join(materialise(linked_nodes), "pattern").select(
        "text_no",
        (coalesce("reach", lit(0)) + intra_node_links).alias("other_links"),
        "group_first",
    )


def _join_tiles(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute link statistics for all candidate tile pairs. Each node pair is compared in at most one tile pair."""
    prefixes = _build_prefix_index(nodes, settings)
    blocking_key = F.max(struct("holders", -col("place"), "column"))["column"]
    block_members = materialise(
        prefixes.groupBy("node", "size").agg(blocking_key.alias("block"))
    )
    required_tiles = greatest(
        count("*") / settings.tile_rows, F.sum("size") / settings.tile_entries
    )
    blocks = materialise(
        block_members.groupBy("block").agg(
            least(ceil(required_tiles), count("*")).alias("tiles")
        )
    )
    tile = struct("block", pmod(xxhash64("node"), "tiles").alias("part"))
    tiled_nodes = materialise(
        block_members.join(blocks, "block").select(
            "node", "block", "tiles", tile.alias("tile")
        )
    )

    tile_pairs = _find_candidate_tile_pairs(prefixes.join(tiled_nodes, "node"))
    pairs_by_tile = materialise(
        tile_pairs.withColumn("tile", explode(array_distinct(array("left", "right"))))
    )
    side_flags = {
        "on_left": col("tile") == col("left"),
        "on_right": col("tile") == col("right"),
    }
    operands = (
        tiled_nodes.join(pairs_by_tile, "tile")
        .withColumns(side_flags)
        .select("left", "right", "node", *side_flags)
    )
    operands = operands.join(nodes.select("node", "size", "weight", "columns"), "node")

    def multiply(rows: pa.Table) -> pa.Table:
        return _multiply_tiles(rows.sort_by("node"), settings)

    return (
        repartition_by_keys(operands, "left", "right")
        .groupBy("left", "right")
        .applyInArrow(multiply, LINK_STATS_SCHEMA)
    )


def _build_prefix_index(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build an inverted index of the prefix columns shared by multiple nodes.

    ``largest_partner`` is the maximum set size a node can match if that column is the first the pair has in common.
    """
    length = F.size("columns").cast("long")
    size = col("size")
    percent = settings.percent
    prefix = F.slice(
        "columns", 1, (length - ceil(percent * size / 100) + 1).cast("int")
    )
    entries = nodes.select(
        "node",
        "size",
        length.alias("length"),
        posexplode(prefix).alias("place", "column"),
    )
    column_counts = materialise(
        entries.groupBy("column").agg(count("*").alias("holders")).filter("holders > 1")
    )
    max_match_size = (
        floor((100 + percent) * (col("length") - col("place")) / percent) - size
    )
    return materialise(
        entries.join(column_counts, "column")
        .withColumn("largest_partner", max_match_size)
        .drop("length")
    )


def _find_candidate_tile_pairs(prefixes: DataFrame) -> DataFrame:
    """Return (``left``, ``right``) tile pairs for blocks that share a prefix column and have compatible set sizes."""
    size_bounds = prefixes.groupBy("column", "block", "tiles").agg(
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_partner"),
    )
    block_pairs = (
        size_bounds.alias("a")
        .join(size_bounds.alias("b"), "column")
        .filter(
            "a.block <= b.block AND a.smallest <= b.largest_partner AND b.smallest <= a.largest_partner"
        )
        .select(
            struct("a.block", "a.tiles").alias("left"),
            struct("b.block", "b.tiles").alias("right"),
        )
        .distinct()
    )

    def explode_tiles(pairs: DataFrame, side: str) -> DataFrame:
        exploded = pairs.withColumn(
            "part", explode(sequence(lit(0), col(f"{side}.tiles") - 1))
        )
        return exploded.withColumn(side, struct(f"{side}.block", "part")).drop("part")

    return explode_tiles(
        explode_tiles(block_pairs, "left").repartition("left"), "right"
    ).filter(col("left") <= col("right"))


def _multiply_tiles(rows: pa.Table, settings: JoinSettings) -> pa.Table:
    """Multiply the left tile by the transpose of the right (possibly the same tile) and return link statistics."""
    left, right = (
        np.flatnonzero(rows[side].to_numpy()) for side in ("on_left", "on_right")
    )
    sizes = rows["size"].to_numpy()
    columns = rows["columns"].combine_chunks()
    is_linked = settings.links(
        _count_intersections(columns.take(left), columns.take(right)),
        sizes[left, None],
        sizes[right],
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    accumulator = LinkAccumulator(rows)
    accumulator.add(left[left_idx], right[right_idx])
    return accumulator.table()


def _count_intersections(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of two sparse binary matrices.

    Only columns present in both are densified, one panel at a time.
    """
    shared_columns = pa.array(
        np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    )

    def iter_panels(tile: pa.ListArray) -> Iterator[np.ndarray]:
        rows = tile.value_parent_indices().to_numpy()
        columns = pc.index_in(tile.flatten(), shared_columns).fill_null(-1).to_numpy()
        for start in range(0, len(shared_columns), PANEL_COLUMNS):
            panel = np.zeros(
                (len(tile), min(PANEL_COLUMNS, len(shared_columns) - start)), np.float32
            )
            in_panel = (columns >= start) & (columns < start + PANEL_COLUMNS)
            panel[rows[in_panel], columns[in_panel] - start] = 1
            yield panel

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_panel, right_panel in zip(iter_panels(left), iter_panels(right)):
        overlaps += (left_panel @ right_panel.T).astype(np.int64)
    return overlaps
