"""Hierarchical sharding: map each key to a region, rack and shard by weighted rendezvous hashing.

See Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data" (2006). At each level, the
key and each child's path are hashed to an exponential variate, which is divided by the child's weight, and the child
with the lowest score is selected. Children therefore receive keys in proportion to their weights, and each score is
independent of other nodes: when weights change, a key moves only into a subtree that grew or out of one that shrank.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from ridgepole.llm.relational import let, unique_column_name, with_rank
from ridgepole.sources.scratch import Scratch

LEVELS = ("region", "rack", "shard")
NodePath = tuple[int, ...]


@dataclass(frozen=True)
class ShardTree:
    """A shard topology, with node weights keyed by path: (region,), (region, rack) or (region, rack, shard).

    Shard IDs are unique across the tree. A weight of zero drains a node.
    """

    weights: Mapping[NodePath, float]
    seed: int = 0

    def __post_init__(self):
        shard_ids = [path[-1] for path in self.weights if len(path) == len(LEVELS)]
        if len(set(shard_ids)) < len(shard_ids) or not all(
            0 <= weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                "Shard numbers must be unique, and weights finite and not negative"
            )
        active_paths = {path for path, weight in self.weights.items() if weight}
        if {(), *(path for path in active_paths if len(path) < len(LEVELS))} - {
            path[:-1] for path in active_paths
        }:
            raise ValueError(
                "The tree, and every region and rack with a weight, needs a child with a weight"
            )

    @classmethod
    def of_shards(cls, shard_weights: Mapping[NodePath, float], seed: int = 0) -> Self:
        """Build a tree whose rack and region weights sum their shards', so each shard gets its proportional share."""
        weights = defaultdict(float)
        for path, weight in shard_weights.items():
            for depth in range(1, len(LEVELS) + 1):
                weights[path[:depth]] += weight
        return cls(dict(weights), seed)

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int, seed: int = 0
    ) -> Self:
        """Build a tree of equally weighted shards, with shards, racks and regions numbered sequentially from 0."""
        per_region = racks_per_region * shards_per_rack
        shard_ids = range(regions * per_region)
        return cls.of_shards(
            {
                (shard // per_region, shard // shards_per_rack, shard): 1.0
                for shard in shard_ids
            },
            seed,
        )

    def with_shard(
        self, region: int, rack: int, shard: int, weight: float = 1.0
    ) -> Self:
        """Return a copy with one shard added. Keys move only to the new shard.

        To guarantee this, an existing region or rack keeps its weight, so only its own shards lose keys. A shard in a
        new region takes its proportional share from all others. `rebalanced` restores proportional shares everywhere,
        at the cost of moving more keys.
        """
        ancestor_weights = {(region,): weight, (region, rack): weight}
        return type(self)(
            {**ancestor_weights, **self.weights, (region, rack, shard): weight},
            self.seed,
        )

    def rebalanced(self) -> Self:
        """Return a copy with rack and region weights recomputed, so each shard gets its proportional share."""
        shard_weights = {
            path: weight
            for path, weight in self.weights.items()
            if len(path) == len(LEVELS)
        }
        return self.of_shards(shard_weights, self.seed)

    def place(self, key: Column | str) -> Column:
        """Return a key's `region`, `rack` and `shard`. The key is cast to string, so its type does not matter."""
        key_hash = xxhash64(
            lit(self.seed), (col(key) if isinstance(key, str) else key).cast("string")
        )

        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, child["place"]), 11) + 1
            ) / float(2**53)
            return struct(
                (-log(uniform) / child["weight"]).alias("draw"), child.alias("child")
            )

        selected = struct(lit(0).alias("index"))
        for children in self._children_by_level():
            selected = array_min(transform(children[selected["index"]], score_child))[
                "child"
            ]
        return let(
            selected["place"],
            lambda path: struct(
                *(path[i].alias(name) for i, name in enumerate(LEVELS))
            ),
        )

    def _children_by_level(self) -> list[Column]:
        """Build one constant lookup table per level, mapping each parent's index to its active children."""
        tables, parents = [], [()]
        for _ in LEVELS:
            children: dict[NodePath, list] = {parent: [] for parent in parents}
            parents = sorted(
                path
                for path, weight in self.weights.items()
                if weight and path[:-1] in children
            )
            for index, path in enumerate(parents):
                children[path[:-1]].append(
                    {"index": index, "place": path, "weight": self.weights[path]}
                )
            children_json = lit(json.dumps(list(children.values())))
            tables.append(
                from_json(
                    children_json,
                    "array<array<struct<index: int, place: array<int>, weight: double>>>",
                )
            )
        return tables


def assign_shards(
    df: DataFrame, tree: ShardTree, scratch: Scratch, key: str = "doc_id"
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, replacing any input columns with those names.

    `slot` is a contiguous, zero-based row number within the shard, in a pseudorandom order determined by the key and
    seed. Rows with equal keys, including null, share a shard and get adjacent slots. All columns are shuffled, so
    pass only those needed.
    """
    packed = df.drop(*LEVELS, "slot").select(
        struct("*").alias("row"), col(key).alias("key")
    )
    assigned = packed.withColumn("place", tree.place("key")).select(
        "row", "key", "place.*"
    )
    ranked = with_rank(
        assigned, "shard", [_shuffle_hash("key", tree), "key"], "slot", scratch
    )
    return ranked.select("row.*", *LEVELS, "slot")


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned by region, rack and shard, using a single shuffle.

    A large shard is split across tasks, each writing a range of its slots. Rows are salted with their source
    partition ID, so a hot key or the null key is also split across tasks.
    """
    placement = tree.place(key)
    salt_col = unique_column_name(df, "salt")
    sort_keys = [*LEVELS, _shuffle_hash(key, tree)]
    assigned = df.withColumns(
        {
            salt_col: spark_partition_id(),
            **{level: placement[level] for level in LEVELS},
        }
    )
    partitioned = assigned.repartitionByRange(*sort_keys, salt_col).drop(salt_col)
    partitioned.sortWithinPartitions(*sort_keys).write.partitionBy(*LEVELS).parquet(
        path
    )


def _shuffle_hash(key: str, tree: ShardTree) -> Column:
    return xxhash64(col(key).cast("string"), lit(tree.seed))
