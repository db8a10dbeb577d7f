"""Records found by comparing hash trees, against a plain comparison."""

import random

from lakeward.llm.fixity import differing_records

SCHEMA = "offset long, payload string, hash string, node int"


def test_only_differing_records_are_found(spark):
    # Made-up replicas: damaged, missing, added, repeated, null and empty records.
    rng = random.Random(1)
    first = {n: f"record {n}" for n in [*range(-70, 200), *rng.sample(range(10**6), 300)]}
    first |= {300: None, 301: "", 302: "x" * 200_000}
    second = dict(first) | {5: "record 5 ", -70: "gone bad", 300: "", 301: None, 302: "x" * 199_999 + "y", 10**7: "new"}
    del second[100]
    rows = [[(n, t, "h", 1) for n, t in side.items()] + [(None, "no offset", "", 0)] for side in (first, second)]
    for side in rows:
        side += [(400, "twice", "", 0), (400, "other", "", 0)]
    rows[1] += [(401, "a", "", 0), (401, "a", "", 0)]
    rows[0] += [(401, "a", "", 0)]
    frames = [spark.createDataFrame(rng.sample(side, len(side)), SCHEMA) for side in rows]
    found = differing_records(*frames).collect()
    want = {n for n in first.keys() | second.keys() if (n in first, first.get(n)) != (n in second, second.get(n))}
    assert sorted(r.offset for r in found) == sorted(want | {401})
    assert {r.offset for r in found if r.first_hash is None} == {10**7}
    assert {r.offset for r in found if r.second_hash is None} == {100}


def test_empty_replicas(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(7000, "a", "", 0)], SCHEMA)
    assert differing_records(none, none).count() == 0
    assert [r.offset for r in differing_records(none, one).collect()] == [7000]
