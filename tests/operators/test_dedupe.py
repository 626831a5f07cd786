from tallygate.operators.dedupe import get_new_records, top_n_per_key
from tallygate.operators.joins import semi_join, with_share_of_total, anti_join
from tests.comparison import values


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "name string, n int")


def test_get_new_records_keeps_first_row_per_new_key_including_null(spark):
    incoming_df = rows(spark, ("a", 2), ("a", 1), ("b", None), (None, 4), (None, 3))
    existing_df = rows(spark, ("b", 9), ("z", 9))
    assert values(get_new_records(incoming_df, existing_df, ["name"], ["n"]), "n") == [
        1,
        3,
    ]
    assert values(
        get_new_records(incoming_df, rows(spark, (None, 9)), ["name"], ["n"]), "n"
    ) == [None, 1]


def test_top_n_per_key_ranks_start_at_one(spark):
    top_df = top_n_per_key(
        rows(spark, ("a", 7), ("a", 5), ("a", 6), ("b", 9)), ["name"], ["n"], 2, "no"
    )
    assert values(top_df, "name", "no", "n") == [("a", 1, 5), ("a", 2, 6), ("b", 1, 9)]


def test_semi_and_anti_joins_do_not_duplicate_rows(spark):
    left_df = rows(spark, ("a", 1), ("b", 2), (None, 3))
    right_df = rows(spark, ("a", 0), ("a", 0), (None, 0))
    assert values(semi_join(left_df, right_df, ["name"]), "n") == [1, 3]
    assert values(anti_join(left_df, right_df, ["name"]), "n") == [2]


def test_share_is_null_when_total_is_zero(spark):
    shares_df = with_share_of_total(
        rows(spark, (None, 1), (None, 3), ("a", 0)), ["name"], "n", "share"
    )
    assert values(shares_df, "n", "share") == [(0, None), (1, 0.25), (3, 0.75)]
