"""Properties of merges and profiles over generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tierflow.operators import merge, profiling

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
batches = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=9)), min_size=0, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None)


@SETTINGS
@given(batches, batches)
def test_replaying_a_deduplicating_merge_inserts_nothing(spark, target_rows, batch_rows):
    target = spark.createDataFrame(target_rows, "k int, v int")
    batch = spark.createDataFrame(batch_rows, "k int, v int")
    inserted = merge.insert_new(batch, target, ["k"], ["v"])
    after = target.unionByName(inserted)
    assert merge.insert_new(batch, after, ["k"], ["v"]).count() == 0
    expected = {k for k, _ in batch_rows if k is not None} - {k for k, _ in target_rows}
    assert sorted(r.k for r in inserted.collect()) == sorted(expected)


@SETTINGS
@given(batches, batches)
def test_plain_merge_reinserts_only_null_keys(spark, target_rows, batch_rows):
    target = spark.createDataFrame(target_rows, "k int, v int")
    batch = spark.createDataFrame(batch_rows, "k int, v int")
    after = target.unionByName(merge.insert_unmatched(batch, target, ["k"]))
    again = merge.insert_unmatched(batch, after, ["k"]).count()
    assert again == sum(1 for k, _ in batch_rows if k is None)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(allow_infinity=False)),
                          st.one_of(st.none(), st.text(max_size=3))), max_size=15))
def test_null_and_present_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, "x double, s string")
    for r in profiling.null_counts(df).collect():
        assert r.null_count + r.present_count == len(rows)
    exact = {r.column_name: r.distinct_count for r in profiling.distinct_counts(df).collect()}
    xs = {("nan" if v != v else (0.0 if v == 0 else v)) if v is not None else None for v, _ in rows}
    assert exact == {"x": len(xs), "s": len({s for _, s in rows})}
