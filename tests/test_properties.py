"""Property: for any split of the loads, merging the later part equals one full build."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from parkflow.plans import incremental as I
from parkflow.plans import silver as S

BASE = dt.datetime(2026, 7, 4, 12, 0)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["e1", "e2", "e3", "e4"]),   # event id, repeated on purpose
        st.integers(min_value=-5, max_value=100),     # wait
        st.integers(min_value=0, max_value=5),        # load hour offset
        st.integers(min_value=0, max_value=3000),     # event minute offset
        st.sampled_from(["Ride_A", "ride_a", "RIDE_B"]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=6, deadline=None)
@given(rows=rows_strategy, cut=st.integers(min_value=0, max_value=5))
def test_merge_of_any_split_equals_full_build(spark, rows, cut):
    data = [
        (eid, "g", "p", ride, wait, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(hours=h), f"k{i}")
        for i, (eid, wait, h, m, ride) in enumerate(rows)
    ]
    bronze = spark.createDataFrame(
        data, "event_id string, guest_id string, park string, ride string, wait_time_mins int, "
              "event_timestamp timestamp, loaded_at timestamp, s3_file_name string")
    mark = BASE + dt.timedelta(hours=cut)
    early = S.queue_entry(bronze.filter(bronze.loaded_at <= mark))
    late = S.queue_entry(bronze.filter(bronze.loaded_at > mark))
    full = S.queue_entry(bronze)
    cols = full.columns
    merged = I.merge_rows(early, late, "event_id")
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == sorted(tuple(r) for r in full.collect())
