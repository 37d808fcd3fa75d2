"""Input tables for the tests. All names, response bodies and corrupt records are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

STATS = ["hp", "attack", "defence", "sp_attack", "sp_defence", "speed"]
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
FLAG = pa.bool_()
TIME = pa.timestamp("us", tz="UTC")

SCHEMAS = {
    "creatures": {
        **dict.fromkeys(["creature_id", "league_id", "entry_no"], LONG),
        **dict.fromkeys(
            ["species", "type1", "type2", "ability1", "ability2", "ability3"], TEXT
        ),
        **dict.fromkeys(
            ["creature_level", "base_experience", *STATS, "stat_total"], INT
        ),
        **dict.fromkeys(["weight", "height"], DOUBLE),
        **dict.fromkeys(["seed_type", "egg_type1", "egg_type2", "moves"], TEXT),
    },
    "type_chart": {"attack_type": TEXT, "defend_type": TEXT, "multiplier": DOUBLE},
    "roster_files": {
        "file_id": LONG,
        "file_name": TEXT,
        "sent_at": TIME,
        "file_bytes": pa.binary(),
    },
    "move_cache": {
        "slug": TEXT,
        "is_found": FLAG,
        **dict.fromkeys(["move_name", "move_type", "damage_class"], TEXT),
        **dict.fromkeys(["move_power", "move_priority"], INT),
    },
    "cache_files": {"cache_file_id": LONG, "saved_at": TIME, "json_text": TEXT},
    "move_responses": {
        "response_id": LONG,
        "fetched_at": TIME,
        "slug": TEXT,
        "attempt": INT,
        "http_status": INT,
        "body": TEXT,
    },
    "species_responses": {
        "response_id": LONG,
        "fetched_at": TIME,
        "species_key": TEXT,
        "http_status": INT,
        "body": TEXT,
    },
    "match_requests": {
        "request_id": LONG,
        "requested_at": TIME,
        "p1_species": TEXT,
        "p2_species": TEXT,
    },
    "damage_requests": {
        "request_id": LONG,
        "requested_at": TIME,
        "attacker": TEXT,
        "defender": TEXT,
        "move_power": INT,
        "move_type": TEXT,
        "is_physical": FLAG,
    },
    "battles": {
        "battle_id": LONG,
        "fought_at": TIME,
        "p1_id": LONG,
        "p2_id": LONG,
        "p1_won": FLAG,
    },
}

TYPE_CHART = [
    ("Normal", "Normal", 0.5),
    ("Normal", "Mist", 0.0),
    ("Normal", "Moss", 2.0),
    ("Ash", "Moss", 2.0),
    ("Ash", "Ash", 0.5),
    ("Ash", "Tide", 0.5),
    ("Tide", "Ash", 2.0),
    ("Moss", "Tide", 2.0),
    ("Mist", "Mist", 2.0),
    ("Mist", "Normal", 0.0),
]


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_creature(creature_id: int, species: str | None, **overrides) -> dict:
    defaults = {"league_id": 1, "creature_level": 50, **dict.fromkeys(STATS, 50)}
    return {"creature_id": creature_id, "species": species, **defaults, **overrides}


def write_tables(data_dir, **tables) -> str:
    """Append one Parquet file to each named table. Rows are dicts, or tuples in schema order."""
    for name, rows in tables.items():
        columns = SCHEMAS[name]
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), part_file)
    return str(data_dir)


def read_table(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def move_body(name, move_type="ash", damage_class="physical", power=80) -> str:
    body = {
        "name": name,
        "type": {"name": move_type},
        "damage_class": {"name": damage_class},
    }
    return json.dumps({**body, "power": power, "priority": 0})


def species_body(*moves) -> str:
    return json.dumps({"moves": [{"move": {"name": move}} for move in moves]})


def edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate small tables with hot keys and many nulls, ties, duplicates and invalid values."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else pick(other_values)

    def random_timestamp():
        return timestamp_at(rng.randrange(0, 120, 6) + pick([0, 0, 0.5, 1 / 7000]))

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def maybe_corrupt(body):
        return pick(
            [body] * 8
            + [body[:-3], body + " x", body + body, f"[{body}]", "", None, "7"]
        )

    names = [
        f"{prefix}{suffix}"
        for prefix in ("Em", "Brö", "Fer", "Wis")
        for suffix in "abcdefghij"
    ]
    names += [None, "", " ", "Unknown", "\tEMA\xa0", "two words", "two  words", "貝🐚"]
    requested_names = [*names, "nobody", "Emz", "FERAA "]
    types = [
        "Normal",
        "Normal",
        "Ash",
        "Tide",
        "Moss",
        "Mist",
        "ash",
        "Ash ",
        "Void",
        "None",
        None,
    ]
    slugs = [
        "ember-jab",
        "tide-beam",
        "swords-dance",
        "calm-mind",
        "toxic-spikes",
        "u-turn",
    ]
    slugs += ["bulk-up-spikes", "unknown", "", *[f"move-{i}" for i in range(14)]]
    move_tokens = [*slugs, "Ember Jab", " Calm Mind\t", "calm  mind", "never asked"]
    stat_values = [None, 0, 20, 30, 30, 45, 60, 60, 70, 90, 105]

    creatures = []
    for creature_id in rng.sample(range(-5, 400), 130):
        stats = pick_skewed(
            dict.fromkeys(STATS, 60), [{stat: pick(stat_values) for stat in STATS}]
        )
        moves = ",".join(rng.choices(move_tokens, k=rng.randrange(7)))
        creatures.append(
            make_creature(
                creature_id,
                pick_skewed(" Hot", names),
                league_id=pick_skewed(1, range(2, 30)),
                type1=pick(types),
                type2=pick(types),
                creature_level=pick([None, 1, 50, 100]),
                weight=pick([None, float("nan"), 2.5]),
                moves=pick([None, moves, moves, moves, moves]),
                **stats,
            )
        )
    creature_ids = [row["creature_id"] for row in creatures] + [None, 9999]
    hot_creature_id = min(
        row["creature_id"] for row in creatures if row["species"] == " Hot"
    )
    hot_opponent = min(
        (row for row in creatures if row["species"] not in (" Hot", None)),
        key=lambda row: row["creature_id"],
    )

    def random_move_body(slug):
        return move_body(
            pick([slug] * 6 + [5, None]),
            pick(["ash", "tide", "normal", "mist", ""]),
            pick(["physical", "special", "status"]),
            pick([None, None, 0, 40, 90, -5, "80", 80.5]),
        )

    def random_species_body():
        body = species_body(*rng.choices([*slugs, None, 3], k=rng.randrange(25)))
        return pick(
            [body] * 5
            + ['{"moves": null}', '{"moves": {}}', '{"moves": [1, null, {}]}']
        )

    def random_cache_json():
        entries = [
            {"exists": True, "name": "x", "power": rng.randrange(99)},
            {"exists": False},
        ]
        entries += [{"exists": "yes"}, {"name": "x"}, None, 4]
        return (
            maybe_corrupt(
                json.dumps({slug: pick(entries) for slug in rng.sample(slugs, 6)})
            )
            or "{}"
        )

    statuses = [200] * 7 + [404, 429, 500, None]
    return {
        "creatures": creatures,
        "type_chart": TYPE_CHART,
        "move_cache": [
            ("ember-jab", True, "ember-jab", "ash", "physical", 80, 0),
            ("tide-beam", True, "tide-beam", None, "special", 90, 0),
            ("swords-dance", True, "swords-dance", "normal", "status", None, 0),
            ("calm-mind", True, "calm-mind", "mist", None, 0, None),
            ("move-1", False, "Move 1", None, None, None, None),
        ],
        "cache_files": [
            (file_id, random_timestamp(), random_cache_json()) for file_id in range(25)
        ],
        "move_responses": add_duplicates(
            [
                (
                    i,
                    random_timestamp(),
                    slug,
                    1,
                    pick(statuses),
                    maybe_corrupt(random_move_body(slug)),
                )
                for i, slug in enumerate(
                    pick_skewed("u-turn", slugs) for _ in range(120)
                )
            ]
        ),
        "species_responses": add_duplicates(
            [
                (
                    i,
                    random_timestamp(),
                    key or "?",
                    pick(statuses),
                    maybe_corrupt(random_species_body()),
                )
                for i, key in enumerate(
                    pick_skewed("HOT", requested_names) for _ in range(160)
                )
            ]
        ),
        "match_requests": add_duplicates(
            [
                (
                    i,
                    random_timestamp(),
                    *pick_skewed(
                        ("hot", hot_opponent["species"]),
                        [(pick(requested_names), pick(requested_names))],
                    ),
                )
                for i in range(300)
            ]
        ),
        "damage_requests": add_duplicates(
            [
                (
                    i,
                    random_timestamp(),
                    pick_skewed("hot", requested_names),
                    pick(requested_names),
                )
                + (
                    pick([None, 0, -10, 50, 80, 99999]),
                    pick(types),
                    pick([True, False, None]),
                )
                for i in range(600)
            ]
        ),
        "battles": add_duplicates(
            [
                (
                    i,
                    random_timestamp(),
                    pick_skewed(hot_creature_id, creature_ids),
                    pick_skewed(hot_opponent["creature_id"], creature_ids),
                )
                + (pick([True, True, True, False, False, None]),)
                for i in range(500)
            ]
        ),
    }
