"""Small source tables for tests. All companies, addresses and phone numbers are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from samefirm.sources import schemas, tables

SOURCES = (
    tables.ACCOUNTS,
    tables.CLIENTS,
    tables.ACCOUNT_UPDATES,
    tables.EXTRACT_LINES,
    tables.REVIEW_PAIRS,
    tables.PROSPECTS,
    tables.CLEANING_RULES,
)

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)

_LONG_NOTE = " ".join(f"gate{number} ask for desk" for number in range(12))

# Maps each field to (typical values, deliberately dirty values).
_VALUES = {
    "name": (
        [
            "Velm Tools, Inc.",
            "TOOLS VELM",
            "Velm Tool Company",
            "Orrix & Sons",
            "Brask Dental LLC",
        ],
        [
            None,
            "",
            " ",
            "--",
            "The Company",
            "Café Ünd",
            "Завод 𠮷野",
            _LONG_NOTE,
            f"{_LONG_NOTE}s",
        ],
    ),
    "street": (
        [
            "12 North Broadway Avenue",
            "12 N. Brdwy Ave",
            "7 Westminster\tRoad",
            "P.O. Box 44",
        ],
        [
            None,
            "",
            ". .",
            ",",
            "9 Eastreet\nRear",
            "東京 4",
            f"1 Oak Lane {_LONG_NOTE}",
        ],
    ),
    "city": (["Orvan", "ORVAN", "St. Kell"], [None, "", " ", "?"]),
    "state": (["AA", "aa", " A.A. ", "BB", "CC"], [None, "", " ", " ", "é/=%"]),
    "phone": (
        ["+1 (296) 555-0100", "296.555.0100", "296-555-0199", "296-555-0142 x12"],
        [None, " ", "000-000-0000", "N/A", "123-456-7890", "7", "𠮷𠮷"],
    ),
    "postal": (["04817", "04817-4400", "4817"], [None, " ", "00000", "TBD", "--"]),
}


def write_table(path: Path, source: tables.SourceTable, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(source.schema)), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every source table as Parquet. Tables with no rows supplied are written empty."""
    data_dir.mkdir(exist_ok=True)
    for source in SOURCES:
        write_table(
            Path(source.location(data_dir)), source, rows_by_table.get(source.name, [])
        )
    return str(data_dir)


def make_linked_company_tables(n_companies: int, n_words: int) -> dict[str, list[dict]]:
    """Generate linked accounts and clients with random names, plus a few incremental updates."""
    rng, accounts, clients = random.Random(9), [], []
    for n in range(n_companies):
        name = " ".join(
            "".join(rng.choices("bdfgjkqvxz", k=12)) for _ in range(n_words)
        )
        fields = {
            "name": name,
            "state": f"S{n // 2}",
            "phone": f"296{n:07}",
            "city": f"Orvan {n}",
        }
        accounts.append(account(f"A{n}", f"C{n}", **fields))
        clients.append(client(n, f"C{n}", **fields))
    return {
        "crm_accounts": accounts,
        "client_master": clients,
        "account_updates": [update(n, f"A{n}", hour=1, state="S0") for n in range(5)],
        "client_extract_lines": [make_extract_line(1, client(9, state="S0"))],
    }


def firm(**overrides: str | None) -> dict:
    """Return default values for the six company fields, with any overrides applied."""
    return {field: typical[0] for field, (typical, _) in _VALUES.items()} | overrides


def account(account_id: str, client_ref=None, country="US", **fields) -> dict:
    name, street, city, state, phone, postal = firm(**fields).values()
    values = (
        account_id,
        client_ref,
        name,
        street,
        city,
        state,
        postal,
        phone,
        country,
        NOON,
    )
    return dict(zip(schemas.ACCOUNTS.names, values))


def client(
    key: int, client_id=None, country="United States", unit=None, **fields
) -> dict:
    source = fields.pop("source", "DW.DimClient")
    name, street, city, state, phone, postal = firm(**fields).values()
    values = (
        key,
        client_id,
        name,
        street,
        unit,
        city,
        state,
        postal,
        phone,
        country,
        source,
    )
    return dict(zip(schemas.CLIENTS.names, values))


def update(
    update_id: int, account_id: str, hour: float, is_deleted=False, **fields
) -> dict:
    changed_at = NOON + timedelta(hours=hour)
    row = {"account_id": account_id} if is_deleted else account(account_id, **fields)
    delay = timedelta(hours=1, microseconds=update_id % 3 - 1)
    timestamps = {"changed_at": changed_at, "published_at": changed_at + delay}
    return {**row, "update_id": update_id, "is_deleted": is_deleted, **timestamps}


def make_extract_line(line_id: int, row: dict | str, day: int = 0) -> dict:
    text = (
        row
        if isinstance(row, str)
        else "|".join(str(value or "") for value in row.values())
    )
    values = (line_id, f"clients_{day}.txt", NOON + timedelta(days=day), text)
    return dict(zip(schemas.EXTRACT_LINES.names, values))


def make_rule(
    rule_id: int, field: str, kind: str, term: str, replacement: str | None = None
) -> dict:
    return dict(
        zip(schemas.CLEANING_RULES.names, (rule_id, field, kind, term, replacement))
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows with ties, duplicate rows and keys, nulls, blanks, long strings and Unicode."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_fields(dirty_rate: float = 0.12) -> dict:
        return {
            field: choice(values[rng.random() < dirty_rate])
            for field, values in _VALUES.items()
        }

    def random_client_id() -> str | None:
        return choice(
            [None, "", "c1", "C1 ", "C1", "C1", *(f"C{i}" for i in range(25))]
        )

    def random_client(key: int) -> dict:
        country = choice(
            ["United States"] * 12 + ["united states", "United States ", None]
        )
        source = choice(["DimClient", "x_DimClient_2"] * 6 + ["dimclient", None])
        unit = choice([None, None, None, "", ",", " ", "Suite 2"])
        return client(
            key, random_client_id(), country, unit, source=source, **random_fields()
        )

    def random_country() -> str | None:
        return choice(["US"] * 15 + ["us", "US ", None])

    accounts = [
        account(f"A{n}", random_client_id(), random_country(), **random_fields())
        for n in range(90)
    ]
    accounts += [
        account(account_id, "C1")
        for account_id in ("", "a", "Ａ", "𠮷", "copy1", "copy2")
    ]
    accounts += [account("alone", "C2", state="ZZ"), *accounts[:9]]
    clients = [random_client(2**33 + i) for i in range(70)]
    clients += [
        client(9, "C1"),
        client(10, "C3"),
        client(11),
        client(-5, "C4", state="YY"),
    ]
    clients += [client(12, "C90", state="XX"), client(13, "C90", state="XX")]

    # Add true matches, each in its own state, so the models have positive training examples.
    for i in range(40):
        shared_fields = random_fields(dirty_rate=0) | {"state": f"T{i}"}
        accounts.append(account(f"T{i}", f"T{i}", **shared_fields))
        clients.append(client(100 + i, f"T{i}", **shared_fields | {"city": "Orvan"}))

    updates = [
        update(
            n,
            f"A{rng.randrange(60, 110)}",
            choice([-1, 0, 0, 12, 40]),
            n % 9 == 0,
            **random_fields(),
        )
        | ({"billing_country_code": random_country()} if n % 9 else {})
        for n in range(90)
    ]
    lines = [
        random_client(2**33 + rng.randrange(45, 85)) for _ in range(45)
    ] + clients[-6:]
    lines += [
        "|".join(schemas.CLIENTS.names),
        "client_key",
        "",
        "7",
        "|" * 10,
        "7" + "|" * 11,
    ]
    lines += [
        key + "|" * 10 for key in ("007", "-7", "7\n", " 7", "٧", "9" * 18, "9" * 19)
    ]

    def random_review_pair(pair_id: int) -> dict:
        pair_fields = {
            f"{f}_{side}": v
            for side in (1, 2)
            for f, v in random_fields(dirty_rate=0.3).items()
        }
        queued_at = NOON + timedelta(hours=choice([0, 11.999, 12, 50]))
        return {
            "pair_id": pair_id,
            **pair_fields,
            "is_match": choice([0, 0, 1, 1, None, 2]),
        } | {"queued_at": queued_at}

    def random_prospect(prospect_id: int) -> dict:
        phones = [
            2965550100.0,
            12965550100.0,
            -2965550199.0,
            296555.0100,
            0.05,
            1e22,
            1.5e-7,
        ]
        phone = choice([*phones, 0.0, float("nan"), float("inf"), None])
        postal = choice([4817, 48174400, -4817, 0, 99999, None])
        values = (prospect_id, *list(random_fields().values())[:4], postal, phone)
        return dict(zip(schemas.PROSPECTS.names, values))

    return {
        "crm_accounts": accounts,
        "client_master": clients,
        "account_updates": updates + updates[::7],
        "client_extract_lines": [
            make_extract_line(n, row, choice([0, 1])) for n, row in enumerate(lines)
        ],
        "review_pairs": [random_review_pair(i) for i in range(150)],
        "prospects": [random_prospect(i) for i in range(60)],
        "cleaning_rules": [
            make_rule(30, "name", "replace", "kit$", r"$1 \ kit"),
            make_rule(10, "name", "replace", "tools?", "kit"),
            make_rule(20, "name", "replace", "(sons|dental)"),
            make_rule(25, "name", "replace", "VELM", "x"),
            make_rule(40, "name", "remove", "inc"),
            make_rule(41, "name", "deny", "velm"),
            make_rule(50, "street", "replace", "^po box", "pob "),
            make_rule(51, "street", "remove", "rear"),
            make_rule(60, "phone", "deny", "2965550100"),
            make_rule(61, "phone", "deny", "2965550100"),
            make_rule(62, "phone", "deny", "na"),
            make_rule(70, "postal", "deny", "00000"),
        ],
    }
