import random
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollferry.operators import components
from pollferry.operators.components import connected_components
from pollferry.operators.joins import (
    FAN_OUT,
    fan_out_join,
    join_lookup,
    prefilter_by_keys,
    salted_join,
)
from pollferry.operators.ordered import with_successors, with_preceding_sum
from pollferry.operators.selection import get_latest_per_key, collect_top_n
from pollferry.operators.sizing import fits_broadcast, stored_bytes
from pollferry.sources.scratch import materialize
from tests.support import get_executed_plan, collect_sorted_tuples


def create_skewed_df(
    spark, num_rows: int, value_col: str, hot_rows: int = 0, hot_key: int | None = 0
) -> DataFrame:
    """Create rows numbered in ``value_col``. The first ``hot_rows`` use ``hot_key``; the rest cycle through 500 keys."""
    key = F.when(F.col("id") < hot_rows, F.lit(hot_key)).otherwise(F.col("id") % 500)
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(value_col))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
class TestSaltedJoin:
    @pytest.mark.parametrize("how", ["inner", "left"])
    @pytest.mark.parametrize(
        ("hot_left", "hot_right"), [(0, 0), (400, 0), (0, 200), (150, 100)]
    )
    def test_matches_unsalted_join(self, spark, how, hot_left, hot_right):
        left = create_skewed_df(spark, 1000, "a", hot_left).union(
            create_skewed_df(spark, 60, "a", 50, hot_key=None)
        )
        right = create_skewed_df(spark, 400, "b", hot_right).union(
            create_skewed_df(spark, 5, "b", 2, hot_key=None)
        )
        assert collect_sorted_tuples(
            salted_join(left, right, ["key"], how)
        ) == collect_sorted_tuples(left.join(right, "key", how))

    def test_inaccurate_key_counts_do_not_affect_result(self, spark):
        left = create_skewed_df(spark, 1000, "a", 400)
        right = create_skewed_df(spark, 400, "b")
        joined = salted_join(
            left,
            right,
            ["key"],
            "left",
            keys_like=create_skewed_df(spark, 900, "c", 900, hot_key=7),
        )
        assert collect_sorted_tuples(joined) == collect_sorted_tuples(
            left.join(right, "key", "left")
        )

    @pytest.mark.parametrize("hot_key", [0, None])
    def test_distributes_hot_key_across_partitions(self, spark, hot_key):
        left = create_skewed_df(spark, 30_000, "a", 15_000, hot_key)
        right = create_skewed_df(spark, 500, "b")
        assert max_partition_fraction(left.join(right, "key", "left")) > 0.5
        assert max_partition_fraction(salted_join(left, right, ["key"], "left")) < 0.25

    def test_distributes_right_side_hot_key(self, spark):
        left = create_skewed_df(spark, 500, "a")
        right = create_skewed_df(spark, 30_000, "b", 15_000)
        assert max_partition_fraction(salted_join(left, right, ["key"])) < 0.25

    def test_distributes_duplicate_rows(self, spark):
        duplicates = spark.range(0, 6400, numPartitions=64).select(
            (F.col("id") * 0).alias("key")
        )
        assert (
            max_partition_fraction(
                salted_join(duplicates, create_skewed_df(spark, 500, "b"), ["key"])
            )
            < 0.35
        )

    def test_rejects_join_types_unsafe_for_row_replication(self, spark):
        with pytest.raises(ValueError, match="full"):
            salted_join(
                create_skewed_df(spark, 1, "a"),
                create_skewed_df(spark, 1, "b"),
                ["key"],
                "full",
            )


@pytest.mark.usefixtures("as_if_large")
class TestFanOutJoin:
    @pytest.mark.parametrize(
        "hot_rows", [(0, 0, 0), (300, 0, 0), (1, 300, 0), (1, 0, 300), (20, 20, 20)]
    )
    def test_matches_unsalted_joins(self, spark, hot_rows):
        facts, *lookups = (
            create_skewed_df(spark, 600, name, hot_count)
            for name, hot_count in zip("abc", hot_rows)
        )
        expected = facts.join(lookups[0], "key").join(lookups[1], "key")
        assert collect_sorted_tuples(
            fan_out_join(facts, lookups, ["key"])
        ) == collect_sorted_tuples(expected)

    def test_distributes_shared_hot_key_with_one_shuffle_per_input(self, spark):
        facts, *lookups = (create_skewed_df(spark, 500, name, 60) for name in "abc")
        joined = fan_out_join(facts, lookups, ["key"])
        assert get_executed_plan(joined).count("Exchange hashpartitioning") == 3
        assert max_partition_fraction(joined) < 0.3

    def test_distributes_key_skewed_only_by_downstream_explode(self, spark):
        lookup = create_skewed_df(spark, 500, "b").withColumn(
            FAN_OUT, F.when(F.col("key") == 7, 10**6).otherwise(1)
        )
        joined = fan_out_join(create_skewed_df(spark, 100_000, "a"), [lookup], ["key"])
        assert joined.columns == ["key", "a", "b"]
        assert max_partition_fraction(joined.filter(F.col("key") == 7)) < 0.35

    def test_lookup_only_key_adds_no_rows_and_uses_no_salt_buckets(self, spark):
        lookups = [
            create_skewed_df(spark, 20_500, name, 20_000, hot_key=-1) for name in "bcd"
        ]
        joined = fan_out_join(
            create_skewed_df(spark, 30_000, "a", 15_000), lookups, ["key"]
        )
        assert joined.count() == 30_000
        assert max_partition_fraction(joined) < 0.3


class TestBroadcastCheck:
    def test_lookup_is_broadcast_only_within_threshold(self, spark, configure):
        facts = create_skewed_df(spark, 100_000, "a", 50_000)
        lookup = materialize(create_skewed_df(spark, 500, "b"))
        configure({"spark.sql.autoBroadcastJoinThreshold": str(stored_bytes(lookup))})
        assert "_salt" not in get_executed_plan(join_lookup(facts, lookup, ["key"]))
        configure(
            {"spark.sql.autoBroadcastJoinThreshold": str(stored_bytes(lookup) - 1)}
        )
        assert "_salt" in get_executed_plan(join_lookup(facts, lookup, ["key"]))

    def test_input_of_unknown_size_is_not_broadcast(self, spark):
        assert not fits_broadcast(
            spark.sparkContext.parallelize([(1,)]).toDF("key: bigint")
        )

    def test_fan_out_join_mixes_broadcast_and_shuffled_lookups(self, spark, configure):
        facts = create_skewed_df(spark, 600, "a", 100)
        lookups = [
            materialize(create_skewed_df(spark, num_rows, name, 3))
            for name, num_rows in (("b", 900), ("c", 40), ("d", 800))
        ]
        configure(
            {"spark.sql.autoBroadcastJoinThreshold": str(stored_bytes(lookups[1]))}
        )
        assert list(map(fits_broadcast, lookups)) == [False, True, False]
        expected = (
            facts.join(lookups[0], "key")
            .join(lookups[1], "key")
            .join(lookups[2], "key")
        )
        assert collect_sorted_tuples(
            fan_out_join(facts, lookups, ["key"]), *expected.columns
        ) == collect_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_large")
class TestOrderedGroups:
    @pytest.fixture
    def rows(self, spark) -> DataFrame:
        return create_skewed_df(spark, 3000, "place", 1500, hot_key=250).withColumn(
            "size", F.col("place") % 7
        )

    def test_preceding_sum_matches_window_function(self, rows):
        running_total = F.sum("size").over(Window.partitionBy("key").orderBy("place"))
        expected = rows.withColumn("before", running_total - F.col("size"))
        assert collect_sorted_tuples(
            with_preceding_sum(rows, ["key"], "place", "size", "before")
        ) == collect_sorted_tuples(expected)

    def test_successors_match_window_functions(self, rows):
        window = Window.partitionBy("key")
        expected = rows.select(
            "*",
            F.lead("place").over(window.orderBy("place")),
            F.max("place").over(window),
        )
        assert collect_sorted_tuples(
            with_successors(rows, ["key"], "place", "next", "last")
        ) == collect_sorted_tuples(expected)

    def test_skewed_group_is_split_across_partitions(self, rows):
        totals = with_preceding_sum(rows, ["key"], "place", "size", "before")
        assert (
            max_partition_fraction(
                totals.filter((F.col("key") == 250) & (F.col("before") >= 0))
            )
            < 0.6
        )


class TestSelection:
    def test_latest_row_per_key_preserves_nulls(self, spark):
        df = spark.createDataFrame(
            [("1", "a", 1), ("2", "a", None), ("2", "a", None), ("3", None, 3)],
            "_id string, key string, value int",
        )
        assert collect_sorted_tuples(get_latest_per_key(df, ["key"])) == [
            ("2", "a", None),
            ("3", None, 3),
        ]

    def test_top_n_limit_is_applied_before_shuffle(self, spark):
        top_n = collect_top_n(
            create_skewed_df(spark, 2000, "a"),
            ["key"],
            [F.desc("a")],
            2,
            F.col("a"),
            "best",
        )
        assert dict(top_n.collect())[7] == [1507, 1007]
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_executed_plan(top_n).splitlines()
        )


class TestConnectedComponents:
    @staticmethod
    def groups(spark, edges: list[tuple[int, int]]) -> set[frozenset[int]]:
        components_df = connected_components(
            spark.createDataFrame(edges, "one bigint, other bigint")
        )
        return {
            frozenset(nodes)
            for _, nodes in components_df.groupBy("component")
            .agg(F.collect_list("node"))
            .collect()
        }

    def test_matches_disjoint_set_union_on_random_graph(self, spark):
        rng = random.Random(3)
        edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [
            (1000, 1000)
        ]
        expected = set()
        for edge in edges:
            overlapping = {component for component in expected if component & set(edge)}
            expected = expected - overlapping | {frozenset(edge).union(*overlapping)}
        assert self.groups(spark, edges) == expected

    @pytest.mark.parametrize(
        ("edges", "most_passes"),
        [
            (list(pairwise(range(2000))), 25),
            ([(0, leaf) for leaf in range(1, 2000)], 3),
        ],
        ids=["chain", "star"],
    )
    def test_converges_in_few_iterations(self, spark, monkeypatch, edges, most_passes):
        iterations = []
        lowest_neighbours = components._lowest_neighbours

        def record_iteration(remaining_edges: DataFrame, iteration: int) -> DataFrame:
            iterations.append(iteration)
            return lowest_neighbours(remaining_edges, iteration)

        monkeypatch.setattr(components, "_lowest_neighbours", record_iteration)
        assert self.groups(spark, edges) == {frozenset(range(2000))}
        assert len(iterations) <= most_passes

    def test_empty_graph_has_no_components(self, spark):
        assert self.groups(spark, []) == set()


@pytest.mark.parametrize("large", [False, True])
def test_prefilter_keeps_all_matches_with_few_false_positives(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    filtered = prefilter_by_keys(
        spark.range(100_000), materialize(spark.range(0, 100_000, 50)), "id"
    )
    assert filtered.filter("id % 50 = 0").count() == 2_000
    assert filtered.count() < 2_020
    assert "SortMergeJoin" not in get_executed_plan(filtered)
