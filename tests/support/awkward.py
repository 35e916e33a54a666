"""Small synthetic raw tables covering the edge cases that the schemas allow.

Values come from low-cardinality pools to force duplicate keys, conflicting versions and tied ranks.
"""

import csv
import io
import random

from creaseline.functions.laws import BOWLER_DISMISSALS
from creaseline.schemas import BALL_KEY, BRONZE_DELIVERIES, BRONZE_MATCHES
from tests.support.rows import make_file_lines, make_message

INT_EXTREMES = [2**31 - 1, -(2**31)]
IDS = [*range(1, 37), 0, -9000, 2**63 - 1, -(2**63)]
SEASONS = ["2016", "2020/21"] * 6 + ["", " 2016", "x=1%2F:", "X", "x", "été" * 100]
TEAMS = ["A", "B", "C"] * 4 + ["a", "", "No Result"]
# The last two sort differently in code point order and UTF-16 order.
PLAYERS = ["p", "q", "r"] * 4 + [
    "p_q",
    "q_r",
    "P",
    "p ",
    "",
    "NA",
    "not_out",
    "é",
    "ｚ",
    "😀",
]
VENUES = [
    "Oval",
    "Oval, Town",
    " oval ",
    "O.val",
    "Ovál",
    "OVÁL",
    "A  Park",
    "a\tpark",
    ",",
    "",
]
DATES = [
    f"20{year}-0{month}-1{day}"
    for year in (16, 22, 23)
    for month in (4, 5)
    for day in (0, 1)
]
EDGE_CASE_DATES = [
    " 2016-04-10 ",
    "2016-04-10 19:30:00",
    "2016-04-10T19:30",
    "2019-02-30",
    "10/04/2016",
    "2016",
    "2016-4-1",
    "0000-01-01",
    "NA",
]
NUMBERS = ["5", "10", "11", "9.2", "20", "160", "163.0", " 201 "]
EDGE_CASE_NUMBERS = ["0", "-3", ".5", "7.", "1e2", "1e999", "3000000000"]
INVALID_NUMBERS = ["12d", "NaN", "12 runs", "NA", ""]
EXTRAS = [None] * 12 + ["wides", "noballs", "byes", "legbyes", "Wides", "none", ""]
DISMISSAL_KINDS = [*BOWLER_DISMISSALS, "run out", "NA", None]
MINUTES = [0, 4.99, 5, 10, 20, 30.001, 55, 60, 70, 479, 480, 485, 600, 5000]


def _inject_nulls(rng, row, null_rate, keep=()):
    return {
        k: None if k not in keep and rng.random() < null_rate else v
        for k, v in row.items()
    }


def _random_match(rng, match_id):
    teams = rng.choice(TEAMS), rng.choice(TEAMS)
    numbers = NUMBERS * 4 + EDGE_CASE_NUMBERS + INVALID_NUMBERS
    return {
        "id": match_id,
        "season": rng.choice(SEASONS),
        "city": rng.choice(["Town", "Unknown", None]),
        "date": rng.choice(DATES * 2 + EDGE_CASE_DATES),
        "match_type": rng.choice(["League", "Final"]),
        "player_of_match": rng.choice(PLAYERS),
        "venue": rng.choice(VENUES),
        "team1": teams[0],
        "team2": teams[1],
        "toss_winner": rng.choice([*teams, "No Result"]),
        "toss_decision": rng.choice(["bat", "field", "Bat"]),
        "winner": rng.choice([*teams, *teams, "C", None]),
        "result": rng.choice(["runs", "wickets"] * 3 + ["tie", "no result"]),
        "result_margin": rng.choice(numbers),
        "target_runs": rng.choice(numbers),
        "target_overs": rng.choice(numbers),
        "super_over": rng.choice("YNy"),
        "method": rng.choice([None, None, "NA", "D/L"]),
        "umpire1": 'U "One", Snr',
        "umpire2": "U Two",
    }


def _random_ball(rng):
    batter = rng.choice(PLAYERS)
    runs = rng.choice([0, 0, 1, 2, 4, 4, 6, 6] * 12 + [3, 5, -1, 11, 45, 50])
    extras = rng.choice([0] * 90 + [1] * 20 + [-1, *INT_EXTREMES])
    is_wicket = rng.random() < 0.35
    return {
        "match_id": rng.choice([1] * 20 + [2] * 8 + [404, *IDS[:-6], *IDS[-4:]]),
        "inning": rng.choice([1, 1, 2, 2, 2, 3]),
        "batting_team": rng.choice(TEAMS),
        "bowling_team": rng.choice(TEAMS),
        "over": rng.choice(
            [0, 1, 2, 3, 6, 7, 10, 11, 15, 16, 19, 20] * 4 + [21, *INT_EXTREMES]
        ),
        "ball": rng.choice([*range(1, 8)] * 8 + [0, 63, 64, 65, *INT_EXTREMES]),
        "batter": batter,
        "bowler": rng.choice(PLAYERS),
        "non_striker": rng.choice(PLAYERS),
        "batsman_runs": runs,
        "extra_runs": extras,
        "total_runs": rng.choice([runs] * 150 + [runs + 1] * 50 + INT_EXTREMES),
        "extras_type": rng.choice(EXTRAS),
        "is_wicket": rng.choice([int(is_wicket)] * 40 + [2, -1]),
        "player_dismissed": (
            rng.choice([batter, batter, rng.choice(PLAYERS)]) if is_wicket else None
        ),
        "dismissal_kind": rng.choice(DISMISSAL_KINDS) if is_wicket else None,
        "fielder": rng.choice(PLAYERS) if is_wicket else None,
    }


def _inject_duplicates(rng, rows, duplicate_rate):
    with_duplicates = rows + rng.choices(rows, k=int(duplicate_rate * len(rows)))
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_feed(rng, records, key_columns, ops):
    messages = []
    for event_id, record in enumerate(records):
        op = rng.choice(ops)
        payload = _inject_nulls(
            rng, record, 1 if op == "delete" else 0.02, keep=key_columns
        )
        delay = rng.choice([0, 60, 60.000001, 90000])
        messages.append(make_message(event_id, op, payload, rng.choice(MINUTES), delay))
    return _inject_duplicates(rng, messages, 0.2)


def _random_file_lines(rng, records, schema):
    def to_csv_line(record, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            map(record.get, schema.names)
        )
        return buffer.getvalue()

    valid_lines = [
        to_csv_line(record, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for record in records
    ]
    corrupted_lines = []
    for line in valid_lines:
        pos = rng.choice([0, len(line), rng.randrange(len(line))])
        noise = rng.choice(['"', '""', ",", " ", "+", "9", "\r", "٣"])
        corrupted_lines.append(line[:pos] + noise + line[pos:])
    junk_lines = [
        "",
        " ",
        ",".join(schema.names),
        "," * (len(schema) - 1),
        '"' + 'x""' * 20000,
    ]
    return make_file_lines(
        junk_lines + valid_lines + corrupted_lines + junk_lines + valid_lines[:3]
    )


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    matches = [_random_match(rng, match_id) for match_id in IDS]
    balls = [_random_ball(rng) for _ in range(2500)]
    bronze_matches = [_inject_nulls(rng, row, 0.04) for row in matches]
    bronze_matches += [row | {"venue": "Elsewhere"} for row in bronze_matches[4:7]]
    bronze_matches += [row | {"season": "1999"} for row in bronze_matches[6:9]]
    bronze_balls = [_inject_nulls(rng, row, 0.03) for row in balls + balls[:300]]
    match_updates = rng.choices(matches[:20], k=60)
    match_updates += [_random_match(rng, rng.randrange(60)) for _ in range(60)]
    ball_updates = rng.choices(balls[:150], k=300) + [
        _random_ball(rng) for _ in range(300)
    ]
    return {
        "bronze_matches": _inject_duplicates(rng, bronze_matches, 0.2),
        "bronze_deliveries": _inject_duplicates(rng, bronze_balls, 0.2),
        "match_feed": _random_feed(
            rng, match_updates, ["id"], ["toss", "toss", "fix", "delete", "Delete"]
        ),
        "ball_feed": _random_feed(
            rng, ball_updates, BALL_KEY, ["new", "new", "new", "fix", "delete"]
        ),
        "match_file_lines": _random_file_lines(rng, bronze_matches, BRONZE_MATCHES),
        "delivery_file_lines": _random_file_lines(
            rng, bronze_balls[:300], BRONZE_DELIVERIES
        ),
    }
