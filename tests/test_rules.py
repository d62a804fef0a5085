"""Edge cases for pricing, JSON parsing and request validation. All test data is synthetic."""

import json
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.operators import costing, intake, payroll
from tests.sample_books import (
    JOB_TYPES,
    QUANTITY_COLUMNS,
    to_multiset,
    write_ledger_tables,
)

WORKERS = [
    {"id": 1, "first_name": "Ann", "surname": "One"},
    {"id": 2, "first_name": "Bob", "surname": "Two"},
    {"id": 3, "first_name": "Mary Jo", "surname": "Twin"},
    {"id": 4, "first_name": "Mary", "surname": "Jo Twin"},
]
AMOUNTS = st.decimals("-999999999.99", "999999999.99", places=2)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def test_job_pricing_edge_cases(spark, tmp_path):
    # (job type, cameras, default price, price with 2 included cameras and 10.50 per extra camera)
    cases = [
        (1, 8, 9000, 9063),
        (1, 9, 10000, Decimal("9073.50")),
        (1, -3, 9000, 9000),
        (1, None, None, None),
        (2, None, 2000, 2000),
        (3, 0, 0, 0),
        (3, -2, -1000, -1000),
        (3, None, None, None),
        (4, 5, 500, 500),
        (6, 1, None, None),
        (99, 1, None, None),
    ]
    input_dir = write_ledger_tables(
        tmp_path,
        job_types=JOB_TYPES,
        jobs=[{"id": i, "type_id": case[0]} for i, case in enumerate(cases)],
        expendables=[
            {"id": i, "job_id": i, "camera": case[1]} for i, case in enumerate(cases)
        ],
    )

    default_prices_df = costing.price_jobs(spark, input_dir)
    custom_prices_df = costing.price_jobs(
        spark, input_dir, included_cameras=2, extra_camera_price=Decimal("10.50")
    )

    assert dict(default_prices_df.collect()) == {
        i: case[2] for i, case in enumerate(cases)
    }
    assert dict(custom_prices_df.collect()) == {
        i: case[3] for i, case in enumerate(cases)
    }


@HYPOTHESIS_SETTINGS
@given(jobs=st.lists(st.tuples(AMOUNTS, st.integers(0, 12)), min_size=60, max_size=60))
def test_each_wage_share_is_rounded_half_away_from_zero(spark, tmp_path_factory, jobs):
    jobs = [*jobs, (Decimal(500), 3), (Decimal("0.29"), 2), (Decimal("-0.29"), 2)]
    assignments = [
        (job, worker)
        for job, (_, crew_size) in enumerate(jobs)
        for worker in range(crew_size)
    ]
    input_dir = write_ledger_tables(
        tmp_path_factory.mktemp("shares"),
        costs=[
            {"id": job, "job_id": job, "job_cost": cost}
            for job, (cost, _) in enumerate(jobs)
        ],
        executants=[
            {"id": i, "job": j, "worker": w} for i, (j, w) in enumerate(assignments)
        ],
    )

    shares = costing.split_wages(spark, input_dir).collect()

    assert sorted((row.job_id, row.worker_id) for row in shares) == assignments
    for row in shares:
        cost, crew_size = jobs[row.job_id]
        assert row.wage == (cost / crew_size).quantize(Decimal("0.01"), ROUND_HALF_UP)


@HYPOTHESIS_SETTINGS
@given(amounts=st.lists(AMOUNTS, min_size=60, max_size=60))
def test_gross_pay_is_smallest_integer_covering_tax(spark, tmp_path_factory, amounts):
    amounts = [*amounts, Decimal(94), Decimal("0.95"), Decimal("999999999.64")]
    monthly_wages = [
        dict(id=i, worker_id=i, pay_year=2021, wage_month=x)
        for i, x in enumerate(amounts)
    ]
    input_dir = write_ledger_tables(
        tmp_path_factory.mktemp("gross"), monthly_wage=monthly_wages
    )

    summary_df = payroll.annual_tax_summary(spark, input_dir).select(
        "worker_id", "gross_total"
    )

    expected = [math.ceil(Fraction(net) * 100 / 94) for net in amounts]
    assert dict(summary_df.collect()) == dict(enumerate(expected))


def test_json_parsing_strictly_follows_the_standard(spark, tmp_path):
    payloads = [
        '["Ann One", "\\u0041nn One", "17", 17, null, ["x"], {"k": 1, "k": 2}, "", "=", "end"]',
        ' \t["a\\"b", "$1\\\\", "\\ud83d\\udd27"]\r\n',
        '["null"]',
        '[" padded "]',
        '[""]',
        '[1, "second"]',
        '{"a": 1, "a": 2, "b": {}}',
        "[]",
        "[ ]",
        "{}",
        '"text"',
        '""',
        "true",
        "null",
        "-0",
        "1" * 40,
        "1.0",
        "1e5",
        " false ",
        "",
        " ",
        "[",
        '["a"',
        '["a',
        '["a",]',
        "['a']",
        '["a"] x',
        '["a"]]',
        '["a"],["b"]',
        "1,2",
        '["a"],["end"]]',
        '1,"end"]',
        "[NaN]",
        "Infinity",
        "[01]",
        "[1.]",
        "[+1]",
        "[1 2]",
        "TRUE",
        '["a\nb"]',
        '[["a\tb"]]',
        '["\\x"]',
        "[/* */]",
        "{a: 1}",
        "\ufeff[]",
        "Ann One",
        "7" * 1001,
        "0" * 1001,
        f'["{"1" * 1500}", -{"2" * 1500}.{"3" * 1500}e{"0" * 1500}]',
        json.dumps(["я" * 200_000, *map(str, range(2000))]),
    ]
    requests = [
        {"request_id": i, "crew": payload} for i, payload in enumerate(payloads)
    ]
    input_dir = write_ledger_tables(tmp_path, job_requests=requests, workers=WORKERS)

    json_types = {
        list: "ARRAY",
        dict: "OBJECT",
        str: "STRING",
        bool: "BOOLEAN",
        type(None): "NULL",
    }
    json_types |= {int: "INTEGER", float: "DOUBLE"}
    expected_summaries, expected_entries = [], []
    for i, payload in enumerate(payloads):
        try:
            value = json.loads(payload, parse_constant=int)
        except ValueError:
            expected_summaries.append((i, "INVALID", None, None))
            continue
        elements = value if isinstance(value, list) else []
        names = [element if isinstance(element, str) else None for element in elements]
        length = len(value) if isinstance(value, (list, dict)) else 1
        expected_summaries.append(
            (i, json_types[type(value)], length, names[0] if names else None)
        )
        expected_entries += [(i, pos, name) for pos, name in enumerate(names)]

    resolved_df = intake.resolve_crew_names(spark, input_dir).select(
        "request_id", "pos", "full_name"
    )
    assert to_multiset(
        intake.inspect_crew_json(spark, input_dir).collect()
    ) == to_multiset(expected_summaries)
    assert to_multiset(resolved_df.collect()) == to_multiset(expected_entries)


def test_job_request_error_codes(spark, tmp_path):
    cases = [
        ({"crew": "[oops", "camera": 128}, "22032"),
        ({"address": "x" * 101, "camera": 128}, "22001"),
        ({"address": "🔧" * 100}, "NO ERROR"),
        ({"utp": 30000, "av": 30000}, "22003"),
        ({"utp": 30000, "av": 30000, "corrugated": None}, "NO ERROR"),
        ({"crew": '["Mary Jo Twin"]', "type_name": "painting"}, "21000"),
        ({"crew": '["ann one"]'}, "23000"),
        ({"crew": '["Ann One", "Ann One"]'}, "23000"),
        ({"crew": "[]", "type_name": "MOUNT"}, "NO ERROR"),
        ({"address": "Resent", "crew": '["Nobody"]'}, "23000"),
        ({"address": "Resent"}, "NO ERROR"),
        ({"address": "RESENT"}, "23000"),
        ({"address": None}, "NO ERROR"),
        ({"address": None}, "NO ERROR"),
    ]
    valid_fields = {
        "job_date": date(2021, 1, 1),
        "type_name": "mount",
        **dict.fromkeys(QUANTITY_COLUMNS, 0),
    }
    requests = [
        {"request_id": i, **valid_fields, "address": f"Site {i}", **overrides}
        for i, (overrides, _) in enumerate(cases)
    ]
    input_dir = write_ledger_tables(
        tmp_path, job_requests=requests * 2, job_types=JOB_TYPES, workers=WORKERS
    )

    statuses = sorted(intake.job_request_status(spark, input_dir).collect())

    assert [row.error_code for row in statuses] == [code for _, code in cases]
    for row in statuses:
        assert (
            row.result_text == "INSERT OK"
            if row.accepted
            else row.error_code in row.result_text
        )


def test_failed_payroll_request_still_inserts_valid_entries(spark, tmp_path):
    cases = [
        ("january", ["Ann One"], ("NO ERROR", 1, 0)),
        ("JANUARY", ["Ann One", "Bob Two"], ("23000", 1, 0)),
        ("january", ["Nobody", "Nobody", 5], ("NO ERROR", 3, 3)),
        ("march", ["Ann One", "Ann One", "Mary Jo Twin"], ("21000", 1, 0)),
        (None, ["Ann One", "Ann One"], ("NO ERROR", 2, 0)),
        ("x" * 16, ["Mary Jo Twin", "Bob Two"], ("22001", 0, 0)),
        ("april", [], ("NO ERROR", 0, 0)),
    ]
    requests = [
        {
            "request_id": i,
            "pay_year": 2021,
            "pay_month": month,
            "worker_names": json.dumps(names),
        }
        for i, (month, names, _) in enumerate(cases)
    ]
    input_dir = write_ledger_tables(
        tmp_path, payroll_requests=requests, workers=WORKERS
    )

    statuses = sorted(payroll.payroll_request_status(spark, input_dir).collect())

    assert [row[1:] for row in statuses] == [expected for *_, expected in cases]


def test_name_suggestions_keep_oversized_name_and_match_longest_typo(spark, tmp_path):
    oversized_name = "x" * 1_000_000
    requests = [{"request_id": 1, "crew": json.dumps([oversized_name, "Ann Onee"])}]
    input_dir = write_ledger_tables(
        tmp_path, job_requests=requests, workers=WORKERS[:1]
    )

    suggestions = intake.suggest_worker_names(spark, input_dir).collect()

    assert sorted(suggestions) == [
        ("Ann Onee", 1, 1, 1),
        (oversized_name, None, None, 1),
    ]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@HYPOTHESIS_SETTINGS
@given(
    staff=st.lists(
        st.tuples(*[st.text("aAя🔧 ", max_size=2)] * 2), min_size=40, max_size=40
    ),
    crews=st.lists(
        st.lists(st.text("aAЯ🔧 ", max_size=5), max_size=4), min_size=40, max_size=40
    ),
)
def test_name_suggestions_match_brute_force_comparison(
    spark, tmp_path_factory, staff, crews
):
    requests = [
        {"request_id": i, "crew": json.dumps([*crew, 7])}
        for i, crew in enumerate(crews)
    ]
    input_dir = write_ledger_tables(
        tmp_path_factory.mktemp("names"),
        workers=[
            {"id": i, "first_name": a, "surname": b} for i, (a, b) in enumerate(staff)
        ],
        job_requests=[*requests, *requests[:5], {"request_id": -1, "crew": '["a a"'}],
    )

    full_names = [" ".join(names) for names in staff]
    expected = []
    for unmatched_name in {name for crew in crews for name in crew} - set(full_names):
        distances = [
            edit_distance(unmatched_name.lower(), name.lower()) for name in full_names
        ]
        matches = [
            (i, distance) for i, distance in enumerate(distances) if distance <= 1
        ]
        request_count = sum(unmatched_name in crew for crew in crews)
        expected += [
            (unmatched_name, *match, request_count)
            for match in matches or [(None, None)]
        ]

    assert to_multiset(
        intake.suggest_worker_names(spark, input_dir).collect()
    ) == to_multiset(expected)
