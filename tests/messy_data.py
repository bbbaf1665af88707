"""Small synthetic test tables with a high proportion of edge cases.

The data is skewed: one client has a third of the rows and one row has hundreds of exact duplicates.
It includes nulls in every nullable column, empty and non-ASCII labels, invalid flags and deliberately
malformed CSV lines. Dates cluster around every window boundary.
"""

import random
from datetime import UTC, date, datetime, time, timedelta

from tests.builders import HEADER, csv_line, make_file_line_rows
from touchtally.period import ANALYSIS_DATE

CLIENTS = [None, "", "007", "7", "é", "ｚ", "😀", *[f"c{i}" for i in range(700)]]
CAMPAIGNS = [None, "", "ｚ", "😀", *[f"m{i}" for i in range(40)]]
EDGE_AGES = [-1, 0, 1, 30, 31, 32, 89, 90, 91, 275, 276, 548, 549, 550, 579, 580]


def _days_ago(days: int) -> date:
    return ANALYSIS_DATE - timedelta(days)


def _random_client(rng: random.Random, among: int = len(CLIENTS)) -> str | None:
    return (
        "house"
        if rng.random() < 1 / 3
        else rng.choice(CLIENTS[: rng.choice([12, among, among, among])])
    )


def _random_campaign(rng: random.Random) -> str | None:
    return rng.choice(CAMPAIGNS[: rng.choice([6, len(CAMPAIGNS)])])


def _random_deployment(rng: random.Random) -> dict:
    sent_date = _days_ago(
        rng.choice(EDGE_AGES) if rng.random() < 0.2 else rng.randrange(560)
    )
    row = {
        "tactic_id": rng.choices(
            [None, "", "hot", f"t{rng.randrange(6000)}"], [2, 1, 3, 94]
        )[0],
        "client_id": _random_client(rng),
        "campaign_id": _random_campaign(rng),
        "campaign_name": rng.choices(
            [None, "Name", "Name, too", "名前 "], [1, 12, 1, 1]
        )[0],
        "deployment_date": rng.choices([sent_date, None, date(1900, 1, 1)], [96, 3, 1])[
            0
        ],
        "channel": rng.choices(["EMAIL", None, "SMS", "email ", ""], [10, 6, 3, 1, 1])[
            0
        ],
        "creative_id": rng.choice([None, "A", "A", "B", f"track-{rng.random()}"]),
        "segment": rng.choice([None, "", "MASS", "mass"]),
        "offer_type": rng.choice([None, "CASHBACK", "CASHBACK"]),
        "revenue": rng.choice(
            [
                None,
                None,
                0.0,
                0.01,
                0.05,
                1.15,
                -20.25,
                499.99,
                500.0,
                1000.0,
                98765432.1,
            ]
        ),
    }
    for outcome in ("response", "conversion"):
        flag = rng.choices([0, 1, None, 2, -1], [70, 20, 6, 2, 2])[0]
        has_date = rng.random() < (0.9 if flag == 1 else 0.03)
        row[f"{outcome}_flag"] = flag
        row[f"{outcome}_date"] = (
            sent_date + timedelta(rng.choice([-2, 0, 1, 5, 30, 31, 45]))
            if has_date
            else None
        )
    return row


def _maybe_corrupt_line(line: str, rng: random.Random) -> str:
    prefix = line.rpartition(",")[0]
    mutations = [
        *[
            "",
            "   ",
            "\t",
            HEADER,
            "-- resumed --",
            prefix,
            f"{line},",
            f"{line},extra,1",
        ],
        *[
            f"{prefix},{amount}"
            for amount in ("1e3", "NaN", " 5", "$5", '"1,000.00"', "+7.50", "12", '""')
        ],
        *[line.replace("-0", replacement, 1) for replacement in ("-", "/0", "-3")],
        *[
            line.replace(",0,", f",{flag},", 1)
            for flag in ("Y", "1.0", "+1", "2147483648", " 1")
        ],
    ]
    return rng.choice(mutations) if rng.random() < 0.25 else line


def _random_delivered_lines(rng: random.Random) -> list[dict]:
    headers_by_file = {
        "deployments_2025-11_00.csv": [HEADER],
        "deployments_2025-12_00.csv": ["", "  ", HEADER.upper()],
        "deployments_2026-01_00.csv": [HEADER.replace("client_id", "clnt_id")],
        "deployments_2026-01_a b+c%é.csv": [],
    }
    lines = make_file_line_rows(
        "deployments_2025-01_blank.csv", "", " "
    ) + make_file_line_rows("deployments_2025-02.csv", HEADER)
    for (file_name, header_lines), num_rows in zip(
        headers_by_file.items(), (900, 300, 8, 4), strict=True
    ):
        lines += make_file_line_rows(
            file_name,
            *header_lines,
            *[
                _maybe_corrupt_line(csv_line(_random_deployment(rng)), rng)
                for _ in range(num_rows)
            ],
        )
    return lines


def _random_offer(rng: random.Random, feed: str, ages_in_days: list[int]) -> dict:
    start = _days_ago(rng.choice([-1, 0, 3, 40]))
    return {
        "feed": feed,
        "effect_date": _days_ago(rng.choice(ages_in_days)),
        "clnt_id": _random_client(rng, among=60),
        "offr_id": rng.choice([None, "", "x", "x", "7"]),
        "campaign_id": rng.choice(CAMPAIGNS[:6]),
        "offer_status": rng.choices(
            [None, "ELIGIBLE", "PRESENTED", "ｚ", "😀"], [3, 12, 3, 1, 1]
        )[0],
        "treatment_start_date": rng.choice([None, start, start, start]),
        "treatment_end_date": rng.choice(
            [None, date(2099, 12, 31), start - timedelta(1), start + timedelta(3)]
        ),
    }


def _random_offers(rng: random.Random) -> list[dict]:
    rows = [
        _random_offer(rng, "eligibility", [-1, 0, 1, 2, 4, 5, 30]) for _ in range(900)
    ]
    rows += [_random_offer(rng, "treatments", [-1, 0, 2, 9]) for _ in range(300)]
    rows += [_random_offer(rng, "retired", [8, 9]) for _ in range(10)]
    suppressions = [_random_offer(rng, "suppression", [0]) for _ in range(15)]
    return (
        rows
        + [rows[0]] * 300
        + suppressions
        + [row | {"effect_date": _days_ago(1)} for row in suppressions]
    )


def _random_event(rng: random.Random, deployments: list[dict]) -> dict:
    deployment = rng.choice(deployments)
    midnight = datetime.combine(
        max(deployment["deployment_date"] or date.min, _days_ago(600)), time(), UTC
    )
    event_time = midnight + timedelta(
        rng.choice([-1, 0, 2, 30, 31]), hours=rng.choice([0, 2, 23.99])
    )
    return {
        "event_id": rng.randrange(900),
        "tactic_id": rng.choices([deployment["tactic_id"], "unknown"], [19, 1])[0],
        "client_id": deployment["client_id"],
        "outcome_type": rng.choices(
            ["response", "conversion", "Response", "opt_out", None], [8, 6, 1, 1, 1]
        )[0],
        "event_time": rng.choices([event_time, None], [19, 1])[0],
        "received_time": event_time
        + timedelta(hours=rng.choice([-2000, -1, 0, 5, 168, 168.001, 900])),
        "revenue": rng.choice([None, 0.0, 12.34, -5.0]),
    }


def _random_campaigns(rng: random.Random) -> list[dict]:
    return [
        {
            "campaign_id": campaign,
            "campaign_name": rng.choice([None, "Name", "name"]),
            "start_date": rng.choices(
                [None, _days_ago(500), _days_ago(89), _days_ago(88)], [1, 6, 1, 1]
            )[0],
            "end_date": rng.choice(
                [None, None, _days_ago(90), _days_ago(89), _days_ago(-9)]
            ),
        }
        for campaign in [*CAMPAIGNS[1:-3], "unused"]
    ]


def _random_assignment(rng: random.Random, assignment_id: int) -> dict:
    return {
        "assignment_id": assignment_id,
        "client_id": rng.choice([_random_client(rng), _random_client(rng), "stranger"]),
        "assigned_date": rng.choice([None, *map(_days_ago, [0, 1, 1, 60, 60])]),
        "channel": rng.choice(["EMAIL", "EMAIL", "SMS", None]),
        "arm": rng.choices(["sent", "withheld", "SENT", None], [10, 10, 1, 1])[0],
        "conversion_flag": rng.choices([0, 1, 2, None], [20, 5, 1, 1])[0],
        "revenue": rng.choice([None, 0.0, 19.99, -5.0]),
    }


def _random_booking(rng: random.Random, booking_id: int) -> dict:
    return {
        "booking_id": booking_id,
        "period_start": rng.choice([None, _days_ago(-1), _days_ago(-1), _days_ago(29)]),
        "channel": rng.choice(["EMAIL", "email", None]),
        "cost_per_contact": rng.choice([None, booking_id / 100]),
    }


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name. Deterministic for a given seed."""
    rng = random.Random(seed)
    deployments = [_random_deployment(rng) for _ in range(4000)]
    events = [_random_event(rng, deployments) for _ in range(1200)]
    redelivered = [
        row
        | {"received_time": row["received_time"] + timedelta(rng.choice([0, 3, 85]))}
        for row in events
    ]
    duplicate_row = deployments[0] | {
        "tactic_id": "copied",
        "client_id": "c1",
        "deployment_date": _days_ago(3),
    }
    return {
        "deployments": deployments + deployments[:100] + [duplicate_row] * 400,
        "deployment_lines": _random_delivered_lines(rng),
        "offer_partitions": _random_offers(rng),
        "outcome_events": events + redelivered[:400] + [events[0]] * 200,
        "campaigns": _random_campaigns(rng),
        "contact_trials": [
            row
            for i in range(3000)
            for row in [_random_assignment(rng, i)] * rng.randint(1, 2)
        ],
        "channel_capacity": [_random_booking(rng, i) for i in range(20)],
    }
