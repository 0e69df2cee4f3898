"""Near-duplicate document grouping using a Chosen Path similarity join on shingle sets.

Identical shingle sets are deduplicated before the join. The join runs in two passes: a few pilot
trees connect most of each group, then the full forest searches only nodes that still span multiple
components. The cost of a group is therefore roughly linear in its size instead of quadratic, and no
edge that could merge two groups is skipped. Only texts with a candidate match are shingled again
and shuffled.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm import chosen_path
from smeltery.llm.chosen_path import Forest
from smeltery.llm.frames import PassthroughColumns, hash_bucket, explode_range
from smeltery.llm.key_filter import KeyFilter
from smeltery.llm.memory import configure_arrow_batch_size
from smeltery.llm.node_sizes import find_multi_component_nodes
from smeltery.llm.text import map_text_blocks
from smeltery.operators.components import connected_components
from smeltery.operators.joins import join_sized_lookup
from smeltery.session import choose_task_count
from smeltery.sources.scratch import Steps, materialize, materialize_and_count

SHINGLE_WORDS = 5
PILOT_TREES = 3

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SKETCH_SCHEMA = "n_shingles long, digest_high long, digest_low long, signature binary"
_MEMBER_SCHEMA = "set_id long, component long, node long"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, forest: Forest = Forest()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents are connected if the Jaccard
    similarity of their full sets is at least the forest's threshold. ``component_id`` is the
    smallest id in the connected component, and the document with that id is marked ``kept``.

    A text that is null or has no words has an empty set and matches nothing. Rows that share an id
    are evaluated independently by their text. A row with a null id is kept only if every id in its
    group is null.
    """
    return _label_components(docs, shingle_words, forest).drop("fingerprint")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, forest: Forest = Forest()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, deduplicated by id and text.

    The lookup table contains only dropped or duplicated rows. Duplicates are reduced within each
    task before the shuffle, so a heavily duplicated row does not skew a single partition.
    """
    row_key = ["id", "fingerprint"]
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    row_status = (
        _label_components(docs, shingle_words, forest)
        .groupBy(non_null_id.alias("id"), "fingerprint")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    affected, count = materialize_and_count(
        row_status.where("NOT kept OR rows > 1").drop("rows")
    )
    passthrough = PassthroughColumns(
        docs, id=non_null_id, fingerprint=_row_fingerprint()
    )
    unique_rows = join_sized_lookup(
        passthrough.rows, (affected, count), row_key, "left_anti"
    )
    duplicate_rows = join_sized_lookup(
        passthrough.rows,
        materialize_and_count(affected.where("kept")),
        row_key,
        "left_semi",
    )
    return passthrough.restore(
        unique_rows.unionByName(duplicate_rows.dropDuplicates(row_key))
    )


def _row_fingerprint() -> Column:
    """Hash the id and text to identify a row even when ids are not unique."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _encode_weighted_component_id(id_col: str, weight_col: str) -> Column:
    """Encode the weight in the top byte of a component id, so higher weights get smaller ids."""
    return F.pmod(id_col, F.lit(2**56)) - F.shiftleft(
        F.floor(2 * F.log2(weight_col)), 56
    )


def _label_components(docs: DataFrame, shingle_words: int, forest: Forest) -> DataFrame:
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", _row_fingerprint().alias("fingerprint")
    )
    configure_arrow_batch_size(docs.sparkSession)
    with Steps(docs.sparkSession) as steps:
        sketch = map_text_blocks(
            partial(chosen_path.sketch, shingle_words), _SKETCH_SCHEMA
        )
        sketches = steps.store(
            docs.withColumn("sketch", sketch).select(
                "doc_id", "fingerprint", "sketch.*"
            )
        )
        sets, set_count = steps.store_counted(
            sketches.where(F.col("n_shingles") > 0)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(
                F.min("doc_id").alias("first_id"),
                F.min("fingerprint").alias("fingerprint"),
                F.count("*").alias("weight"),
                F.first("signature").alias("signature"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        sets = sets.withColumn(
            "component", _encode_weighted_component_id("set_id", "weight")
        )

        similarity_join = _SimilarityJoin(docs, shingle_words, forest, steps, set_count)
        sets = similarity_join.connect(sets, range(-PILOT_TREES, 0), is_thorough=False)
        sets = similarity_join.connect(sets, range(forest.trees()), is_thorough=True)

        duplicate_sets = steps.store(
            sets.where("weight > 1").select(*_DIGEST_COLUMNS, "component", "first_id")
        )
        min_doc_ids = duplicate_sets.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labeled_sets = join_sized_lookup(
            duplicate_sets, steps.store_counted(min_doc_ids), ["component"]
        )
        component_lookup = steps.store_counted(
            labeled_sets.select(*_DIGEST_COLUMNS, "component_id")
        )
        component_id = F.coalesce("component_id", "doc_id")
        return materialize(
            join_sized_lookup(
                sketches, component_lookup, _DIGEST_COLUMNS, "left"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                "fingerprint",
            )
        )


@dataclass(frozen=True)
class _SimilarityJoin:
    docs: DataFrame
    shingle_words: int
    forest: Forest
    steps: Steps
    set_count: int

    def connect(self, sets: DataFrame, trees: range, is_thorough: bool) -> DataFrame:
        """Search ``trees`` and return ``sets`` with updated ``component`` and ``weight`` columns.

        In an oversized node, every member is compared with the node's *probe* sets (counted in the
        ``guests`` column). In the pilot pass, the only probe is the set with the most copies, which
        is the most likely original. In the thorough pass, every set outside the highest-weight
        component is a probe, so no unconnected pair is missed.
        """
        is_probe = (F.col("component") != F.col("heaviest")) == is_thorough
        leaves = self._leaves(sets, trees, is_probe)
        leaves = _repartition_by_node(
            leaves.join(sets.select("set_id", "signature"), "set_id")
        )
        candidates, candidate_count = self.steps.store_counted(
            leaves.mapInArrow(self.forest.screen, f"{_MEMBER_SCHEMA}, heaviest long")
            .groupBy("heaviest", "set_id", "component")
            .agg(F.collect_set("node").alias("nodes"))
        )
        if not candidate_count:
            return sets
        full_sets = self._full_sets(sets, candidates)
        groups = _repartition_by_node(
            self._pooled(candidates, is_probe).join(full_sets, "set_id")
        )
        edges = groups.mapInArrow(self.forest.confirm, "a long, b long")
        merged = connected_components(edges).select("node", "component", "size")
        merged = self.steps.store_counted(merged.toDF("component", "merged", "size"))
        return (
            join_sized_lookup(sets, merged, ["component"], "left")
            .withColumn(
                "component",
                F.coalesce(
                    _encode_weighted_component_id("merged", "size"), "component"
                ),
            )
            .withColumn("weight", F.greatest("size", "weight"))
            .drop("merged", "size")
        )

    def _leaves(self, sets: DataFrame, trees: range, is_probe: Column) -> DataFrame:
        """Return the members of the leaf-sized nodes that span multiple components.

        An oversized node branches further if its probe count exceeds the leaf size, and is split
        into block pairs otherwise. Oversized nodes with mostly the same sets are merged first and
        split as one node.
        """
        sets = sets.select("set_id", "component", "signature")
        frontier = sets.withColumn("nodes", F.lit(list(trees)).cast("array<long>"))
        leaves = []
        leaf_size = self.forest.leaf_size
        member_count = self.set_count * len(trees)
        for prev_depth, depth in pairwise((0, *self.forest.depths)):
            members = self._mixed_members(frontier, member_count, depth - prev_depth)
            leaves.append(members.where(F.col("size") <= leaf_size))
            oversized = members.where(F.col("size") > leaf_size)
            if oversized.isEmpty():
                break

            probe_counts = (
                oversized.where(is_probe)
                .groupBy("node")
                .agg(F.count("*").alias("guests"))
            )
            oversized = join_sized_lookup(
                oversized, self.steps.store_counted(probe_counts), ["node"]
            )
            merged, oversized = self._unite(
                self.steps.store(oversized), len(trees), depth, is_probe
            )
            should_branch = (F.col("guests") > leaf_size) & (
                depth < self.forest.depths[-1]
            )
            to_split = self.steps.store(
                merged.unionByName(oversized.where(~should_branch))
            )
            leaves.append(_split_into_block_pairs(to_split, is_probe, leaf_size))
            oversized, member_count = self.steps.store_counted(
                oversized.where(should_branch)
            )
            if not member_count:
                break
            set_ids = self.steps.store_counted(oversized.select("set_id").distinct())
            nodes = oversized.groupBy("set_id").agg(
                F.collect_list("node").alias("nodes")
            )
            frontier = self.steps.store(
                join_sized_lookup(sets, set_ids, ["set_id"]).join(nodes, "set_id")
            )
        return _union_members(leaves)

    def _mixed_members(
        self, frontier: DataFrame, member_count: int, levels: int
    ) -> DataFrame:
        """Return the members of the multi-component nodes ``levels`` below ``frontier``.

        ``member_count`` is the total length of the frontier's ``nodes`` arrays.
        """
        descend = partial(self.forest.descend, levels)
        expected_members = round(member_count / self.forest.threshold**levels)
        nodes, count = self.steps.store_counted(
            find_multi_component_nodes(frontier, descend, expected_members)
        )
        node_filter = KeyFilter.of(nodes.select(F.col("node").alias("key")), count)
        members = self.steps.store(
            frontier.mapInArrow(partial(descend, wanted=node_filter), _MEMBER_SCHEMA)
        )
        return self.steps.store(join_sized_lookup(members, (nodes, count), ["node"]))

    def _unite(
        self, oversized: DataFrame, num_trees: int, depth: int, is_probe: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Merge overlapping ``oversized`` nodes and return the merged and the unmerged members.

        Near-duplicates and sets just below the threshold co-occur in many nodes, and branching does
        not separate them. Nodes with the same highest-weight component are merged if their pairs
        co-occur often enough that they are still expected to share a node at the maximum depth.
        Each of those pairs is then compared only once.
        """
        max_depth = self.forest.depths[-1]
        members = oversized.groupBy("heaviest", "set_id", "component").agg(
            F.sum("guests").alias("meetings")
        )
        groups = members.groupBy("heaviest").agg(
            F.count("*").alias("size"),
            F.count_if(is_probe).alias("guests"),
            F.avg("meetings").alias("meetings"),
        )
        is_dense = F.col("meetings") >= F.col("guests") * num_trees ** (
            1 - depth / max_depth
        )
        groups = self.steps.store_counted(groups.where(is_dense).drop("meetings"))
        merged = join_sized_lookup(members.drop("meetings"), groups, ["heaviest"])
        return (
            merged.withColumn("node", F.xxhash64("heaviest", F.lit(depth))),
            join_sized_lookup(oversized, groups, ["heaviest"], "left_anti"),
        )

    def _pooled(self, candidates: DataFrame, is_probe: Column) -> DataFrame:
        """Group candidates for verification, merging nodes with the same highest-weight component.

        Each set in a merged group is shuffled once instead of once per tree. Nodes are not merged
        if the group's probe count would exceed the leaf size, since those probes may be unrelated.
        """
        leaf_size = self.forest.leaf_size
        groups = candidates.groupBy("heaviest").agg(
            F.count("*").alias("size"), F.count_if(is_probe).alias("guests")
        )
        groups = self.steps.store_counted(groups.where(F.col("guests") <= leaf_size))
        members = join_sized_lookup(candidates, groups, ["heaviest"], "left")
        merged = members.where(F.col("size").isNotNull()).withColumn(
            "node", F.col("heaviest")
        )
        unmerged = members.where(F.col("size").isNull()).withColumn(
            "node", F.explode("nodes")
        )
        return _union_members(
            [_split_into_block_pairs(merged, is_probe, leaf_size), unmerged]
        )

    def _full_sets(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Recompute ``shingles`` for each set in ``members`` from one representative text."""
        candidate_sets = sets.join(members.select("set_id").distinct(), "set_id")
        candidate_sets = self.steps.store_counted(
            candidate_sets.select("fingerprint", "set_id")
        )
        shingles = map_text_blocks(
            partial(chosen_path.packed_sets, self.shingle_words), "binary"
        )
        texts = join_sized_lookup(
            self.docs, candidate_sets, ["fingerprint"]
        ).dropDuplicates(["set_id"])
        return texts.select("set_id", shingles.alias("shingles"))


def _split_into_block_pairs(
    members: DataFrame, is_probe: Column, block_size: int
) -> DataFrame:
    """Split oversized nodes into one leaf per (member block, probe block) pair."""
    num_rows = F.ceil(F.col("size") / block_size)
    num_columns = F.ceil(F.col("guests") / block_size)
    row_bucket = hash_bucket(num_rows, "set_id")
    column_bucket = hash_bucket(num_columns, "set_id")
    member_blocks = members.withColumns(
        {"row": row_bucket, "column": explode_range(num_columns)}
    )
    probe_blocks = members.where(is_probe).withColumns(
        {"row": explode_range(num_rows), "column": column_bucket}
    )
    block_pairs = member_blocks.unionByName(
        probe_blocks.where(F.col("row") != row_bucket)
    )
    return block_pairs.withColumn("node", F.xxhash64("node", "row", "column"))


def _union_members(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (df.select("node", "set_id", "component") for df in dfs)
    )


def _repartition_by_node(df: DataFrame) -> DataFrame:
    return df.repartition(
        choose_task_count(df.sparkSession), "node"
    ).sortWithinPartitions("node")
