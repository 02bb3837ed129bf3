"""Per-case choices do not depend on row order or partitioning, even with one very hot case."""

import datetime as dt
import random

from docketlens.operators.clean import one_row_per_case
from docketlens.operators.messages import latest_per_case
from docketlens.schemas import BOOLEAN_FIELDS, LINKED_COLUMNS


def _charges(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Made-up charges: a third of all rows belong to one case.
        case = "hot" if i % 3 == 0 else f"c{rng.randrange(40)}"
        r = {c: None for c in LINKED_COLUMNS}
        r.update(case_id=case, case_participant_id=rng.choice(["1", "2", None]),
                 charge_version_id=rng.choice(["a", "b", "c"]), commitment_term=str(rng.randrange(5)),
                 judge=rng.choice(["x", "y", None]), primary_charge=rng.choice([True, False, None]))
        rows.append(tuple(r[c] for c in LINKED_COLUMNS))
    return rows


def _schema():
    return ", ".join(f"{c} {'boolean' if c in BOOLEAN_FIELDS else 'string'}" for c in LINKED_COLUMNS)


def test_representative_charge_ignores_order_and_partitioning(spark):
    rows = _charges(900, 1)
    base = sorted(tuple(r) for r in one_row_per_case(spark.createDataFrame(rows, _schema())).collect())
    for seed, parts in ((2, 1), (3, 7), (4, 23)):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, _schema()).repartition(parts)
        assert sorted(tuple(r) for r in one_row_per_case(df).collect()) == base
    hot = [r for r in rows if r[0] == "hot"]
    def nulls_first(r):
        return tuple((v is not None, v) for v in r[1:])

    expected = min(hot, key=nulls_first)
    got = [r for r in base if r[0] == "hot"][0]
    assert tuple(got[1:-1]) == tuple(expected[1:]) and got[-1] == len(hot)


def test_charges_are_shuffled_before_they_are_sorted(spark):
    # Made-up charges, two for each case.
    rows = [(f"c{i // 2}", *r[1:]) for i, r in enumerate(_charges(200, 6))]
    chosen = one_row_per_case(spark.createDataFrame(rows, _schema()))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("Exchange"):]
    assert {r["n_rows"] for r in chosen.collect()} == {2} and chosen.count() == 100


def test_latest_message_ignores_order_and_partitioning(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2024, 7, 1)
    rows = []
    for off in range(600):
        # Made-up messages: a third name one case, clocks sometimes run backwards.
        case = "hot" if off % 3 == 0 else f"c{rng.randrange(30)}"
        rows.append((case, off % 4, off, t0 + dt.timedelta(seconds=rng.randrange(1000)), f"v{off}"))
    schema = "case_id string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp, v string"
    base = sorted(tuple(r) for r in latest_per_case(spark.createDataFrame(rows, schema), ["v"]).collect())
    shuffled = rows[:]
    rng.shuffle(shuffled)
    again = latest_per_case(spark.createDataFrame(shuffled, schema).repartition(13), ["v"])
    assert sorted(tuple(r) for r in again.collect()) == base
    per_part = {}
    for case, part, off, ts, v in rows:
        if (case, part) not in per_part or off > per_part[(case, part)][0]:
            per_part[(case, part)] = (off, ts, v)
    best = {}
    for (case, part), (off, ts, v) in per_part.items():
        if case not in best or (ts, part, off) > best[case][:3]:
            best[case] = (ts, part, off, v)
    assert {r[0]: r[-2] for r in base} == {c: b[3] for c, b in best.items()}
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert {r[0]: r[-1] for r in base} == counts
