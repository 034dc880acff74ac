"""Small edge-case input tables with a high rate of invalid values, ties and duplicates.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import json
import random
import unicodedata
import uuid
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.build import Row, at, january_date
from ticketlake import domain
from ticketlake.sources.tables import INPUT_SCHEMAS, table_path

MISSING = object()
BLANKS = [None, "", " ", "\t\xa0"]

CHANNEL_SAMPLES = [
    "email",
    "email",
    "chat",
    "webform",
    " chat ",
    "EMAIL",
    "x" * 30,
    *BLANKS,
]
TYPE_SAMPLES = ["P", "P", "Q", "R", "S", "\tR ", "q", "PQ", *BLANKS]
PRIORITY_SAMPLES = ["alta", "media", "baja", "ALTA ", "muy_urgente", *BLANKS]
REGION_SAMPLES = [
    "Norte",
    "Norte",
    "Sur",
    "Área Este",
    "norte",
    " Sur\xa0",
    "all",
    "unknown",
    "𝒵" * 60,
    *BLANKS,
]
CITY_CODE_SAMPLES = [
    "05001",
    "05001",
    "5001",
    " 05001",
    "11001",
    "1100123",
    "AB1",
    "0",
    "88001",
    "٥٠٠١",
    *BLANKS,
]
STATE_SAMPLES = [
    *domain.STATES,
    "IN_PROGRESS",
    "ON_HOLD",
    "CLOSED",
    "closed",
    " CLOSED",
    "ESCALATED",
    None,
    "",
]
TEXT_SAMPLES = [
    "Reclamo URGENTE: solicito corregir la factura",
    unicodedata.normalize("NFD", "Información, ")
    + "información e INFORMACIÓN.\nPronto 🙏",
    "queja/idea; errores no es error2",
    "Una sugerencia, solo informativo: hay riesgo",
    "hola",
    "",
]
TIMESTAMP_SAMPLES = [
    "2026-01-05T10:00:00Z",
    "2026-01-31T23:30:00-05:00",
    "2026-01-06T00:00:00.123456+00:00",
    "2026-01-09T08:00:00",
    "2026-01-09T08:00:00Z",
    "2026-02-02T01:00:00+09:00",
    "2026-02-30T00:00:00Z",
    "2026-01-05 10:00:00",
    "2026",
    "",
]
RUN_IDS = ["run-a", "run-b", "run-c"]


class RowGenerator:
    """Generates reproducible random rows from a fixed seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ticket_ids = [self.uuid() for _ in range(117)] + ["t1", "T1", ""]

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def ticket_id(self) -> str:
        """Return a skewed ticket id: about a third are a single hot key, and some match no ticket."""
        return self.pick(
            [
                self.ticket_ids[0],
                self.pick(self.ticket_ids),
                self.pick([*self.ticket_ids, "lost", " t1"]),
            ]
        )

    def time(self) -> datetime | None:
        """Return a nullable, low-cardinality timestamp, usually within a microsecond of midnight."""
        day = self.pick([-40, -1, 0, 1, 2, 3, 9, 10, 31, 32, 45, 46, 59, 60, 62])
        timestamp = at(day, self.pick([0, 0, 7.5])) + timedelta(
            microseconds=self.pick([0, 0, -1, 1])
        )
        return timestamp if self.random.random() > 0.15 else None

    def ticket(self, ticket_id: str) -> Row:
        return {
            "ticket_id": ticket_id,
            "external_id": self.pick(["RAD-1", "é" * 51, None]),
            "source_channel": self.pick(CHANNEL_SAMPLES),
            "pqrs_type": self.pick(TYPE_SAMPLES),
            "priority": self.pick(PRIORITY_SAMPLES),
            "current_status": self.pick(STATE_SAMPLES) or "",
            "dane_city_code": self.pick(CITY_CODE_SAMPLES),
            "run_id": self.pick(RUN_IDS),
            **{
                name: self.pick(REGION_SAMPLES)
                for name in ("region", "department_name", "city_name")
            },
            **{
                name: self.time()
                for name in ("created_at", "radicated_at", "sla_due_at", "closed_at")
            },
        }

    def status_event(self) -> Row:
        return {
            "event_id": f"e{self.pick([0, *self.random.sample(range(900), 4)])}",
            "ticket_id": self.ticket_id(),
            "ts": self.time(),
            "status_from": self.pick(STATE_SAMPLES),
            "status_to": self.pick(STATE_SAMPLES),
            "actor_role": self.pick(["AGENT", "SYSTEM", "ROBOT_NOCTURNO"]),
            "reason": self.pick([None, "", "r" * 256]),
            "run_id": self.pick(RUN_IDS),
        }

    def message(self, index: int) -> Row:
        return {
            "message_id": f"m{index}",
            "ticket_id": self.ticket_id(),
            "ts": self.time(),
            "role": self.pick(
                ["AGENT", "AGENT", "CITIZEN", "CITIZEN", "agent", "SUPERVISORA"]
            ),
            "text": self.pick(TEXT_SAMPLES),
            "run_id": self.pick(RUN_IDS),
        }

    def prediction(self) -> Row:
        explanation = {
            "topic": self.pick(["agua", "vías", "", None]),
            "matched_keywords": self.pick([["a"], [], None]),
        }
        return {
            "ticket_id": self.ticket_id(),
            "run_id": self.pick(RUN_IDS[:2]),
            "model_type": self.pick(["rules", "tfidf_lr"]),
            "model_version": self.pick(["v1", "v2", "", None]),
            "predicted_type": self.pick(TYPE_SAMPLES),
            "predicted_priority": self.pick(PRIORITY_SAMPLES),
            "score": self.pick([0.0, 0.25, 1.0, 87.0, -0.1, float("nan"), None]),
            "explanation": self.pick([explanation, explanation, explanation, None]),
        }

    def request_text(self, ticket_id: str) -> Row:
        return {
            "ticket_id": ticket_id,
            "subject": self.pick([*TEXT_SAMPLES, None]),
            "body": self.pick([*TEXT_SAMPLES, None]),
            "embedding": self.pick(
                [[self.random.random() for _ in range(16)], [0.5] * 16, [1.0], None]
            ),
            "true_type": self.pick(["P", "Q", "R", None]),
            "true_priority": self.pick(["alta", "media", None]),
        }

    def raw_email(self) -> Row:
        email = {
            "message_id": self.pick([f"m{self.random.randrange(300)}", "m1", None]),
            "from_address": self.pick(
                [" Ana@Correo.Example\xa0", "ÑU@correo.example", "", None]
            ),
            "to_addresses": self.pick([["a@oficina.example", None], [], None]),
            "subject": self.pick([*TEXT_SAMPLES, None]),
            "body": self.pick([*TEXT_SAMPLES, " ", None]),
            "attachments": self.pick([[{"filename": "a.pdf"}, None], [], None]),
            "received_timestamp": self.pick([*TIMESTAMP_SAMPLES, None]),
        }
        return {
            "event_id": self.pick(
                [f"mail-{self.random.randrange(60)}"] * 5 + [None, ""]
            ),
            "ingestion_timestamp": self.pick([*TIMESTAMP_SAMPLES[4:], None]),
            "source": self.pick(["imap", "007", "a/b=c", "", None]),
            "tenant_id": self.pick(["uno", "dos", "unknown", "", None]),
            "email": self.pick([email] * 8 + [None]),
        }

    def json_object(self, **choices: list) -> dict[str, Any]:
        """Build a JSON object from each key's choices, occasionally leaving a field missing, null or mistyped."""
        fields = {
            key: self.pick([*options * (16 // len(options)), MISSING, None, 7, True])
            for key, options in choices.items()
        }
        return {key: value for key, value in fields.items() if value is not MISSING}

    def payload(self, event_type: str) -> dict[str, Any]:
        if event_type == domain.MESSAGE_ADDED:
            return self.json_object(
                role=["agent", "citizen", " Señor"],
                text=TEXT_SAMPLES,
                text_len=[3, "3", 2.5, 2**40],
            )
        if event_type == domain.STATUS_CHANGED:
            return self.json_object(
                status_from=STATE_SAMPLES[8:],
                status_to=STATE_SAMPLES[8:],
                actor_role=["agent"],
                reason=[""],
            )
        if event_type == domain.ATTACHMENT_ADDED:
            return self.json_object(
                file_type=["PDF"],
                size_kb=[12, 2**40, 2**63, 1.5],
                source_channel=CHANNEL_SAMPLES,
            )
        preclassification = self.json_object(
            rules_version=["v2"],
            predicted_pqrs_type=["R"],
            predicted_priority=["alta"],
            score=[0.93, 1, "high"],
            topic=["agua"],
            matched_keywords=[["b", "a"], []],
        )
        return self.json_object(
            external_id=["RAD-1"],
            source_channel=CHANNEL_SAMPLES,
            pqrs_type=TYPE_SAMPLES,
            priority=PRIORITY_SAMPLES,
            geo_region=REGION_SAMPLES,
            geo_municipio=["Villa", {"name": "Villa"}],
            dane_city_code=[*CITY_CODE_SAMPLES, 5001],
            radicated_at=TIMESTAMP_SAMPLES,
            sla_due_at=TIMESTAMP_SAMPLES,
            closed_at=TIMESTAMP_SAMPLES,
            subject=TEXT_SAMPLES,
            text=TEXT_SAMPLES,
            text_len=[MISSING, 5],
            preclassifier=[preclassification],
        )

    def raw_line(self) -> Row:
        event_type = self.pick([domain.TICKET_CREATED, *domain.EVENT_TYPES])
        event = {
            "event_id": self.pick([self.uuid(), self.uuid().upper(), "again"]),
            "ticket_id": self.ticket_id(),
            "event_type": event_type,
            "ts": self.pick(TIMESTAMP_SAMPLES),
            "data": self.payload(event_type),
        }
        if self.random.random() < 0.25:
            key = self.pick(list(event))
            del event[key]
            event |= self.json_object(**{key: [MISSING, "", [], "ticket_created"]})
        text = json.dumps(event, ensure_ascii=self.pick([True, False]))
        escaped = text.replace("_", f"\\u{ord('_'):04x}")
        malformed = [
            "",
            " \t\xa0",
            "null",
            "[]",
            text[:-1],
            text + " x",
            text + text,
            text[:-1] + ', "ts": 1, "ts": 2}',
        ]
        line = self.pick([text] * 6 + [escaped, f" {text}\t", self.pick(malformed)])
        return {
            "batch_day": january_date(self.pick([1, 31, 32])),
            "source": self.pick(["a/b", "007", "", None]),
            "line": line,
        }

    def sheet_row(self) -> Row:
        """Return a row with the columns of both the ``municipalities`` and ``city_weights`` tables."""
        coordinates = ["4.5", "-74.25", " 6\xa0", "+1.5", "4,5", "1e1", "NaN", *BLANKS]
        return {
            "codigo_departamento": self.pick(["05", "5", "88", "123", "xx", *BLANKS]),
            "codigo_municipio": self.pick(CITY_CODE_SAMPLES),
            "nombre_departamento": self.pick(REGION_SAMPLES),
            "nombre_municipio": self.pick(REGION_SAMPLES),
            "latitud": self.pick(coordinates[:4] + coordinates),
            "longitud": self.pick(coordinates[:4] + coordinates),
            "dane_city_code": self.pick(CITY_CODE_SAMPLES),
            "department_name": self.pick(
                ['El "Norte"; viejo', "a\\b", *REGION_SAMPLES]
            ),
            "city_name": self.pick(["dos\nlíneas", *REGION_SAMPLES]),
            "probability": self.pick(
                ["0.2", " 0.3\xa0", "3", "1e-2", "0", "-1", "n/d", "inf", "1d", None]
            ),
        }

    def numbered(self, rows: list[Row], column: str) -> list[Row]:
        """Assign each row a unique sequence number in ``column``, independent of its order in the file."""
        positions = self.random.sample(range(-50, 10 * len(rows)), len(rows))
        return [
            row | {column: position}
            for row, position in zip(rows, positions, strict=True)
        ]


def tables(seed: int = 7) -> dict[str, list[Row]]:
    generator = RowGenerator(seed)
    return {
        "event_log": generator.numbered(
            [generator.raw_line() for _ in range(600)], "line_no"
        ),
        "tickets": [generator.ticket(ticket_id) for ticket_id in generator.ticket_ids],
        "ticket_updates": generator.numbered(
            [generator.ticket(generator.ticket_id()) for _ in range(120)], "arrival"
        ),
        "status_events": generator.numbered(
            [generator.status_event() for _ in range(1200)], "arrival"
        ),
        "messages": [generator.message(index) for index in range(300)],
        "predictions": generator.numbered(
            [generator.prediction() for _ in range(500)], "arrival"
        ),
        "request_texts": [
            generator.request_text(ticket_id)
            for ticket_id in generator.ticket_ids[:100]
        ],
        "raw_emails": [generator.raw_email() for _ in range(200)],
        "municipalities": generator.numbered(
            [generator.sheet_row() for _ in range(40)], "row_no"
        ),
        "city_weights": generator.numbered(
            [generator.sheet_row() for _ in range(60)], "row_no"
        ),
        "city_population": [
            {"dane_city_code": code, "inhabitants": count}
            for code, count in {
                "05001": 2000,
                "05002": 500,
                "11001": 0,
                "88001": None,
                "5001": 9,
            }.items()
        ],
        "entity_names": [
            {
                "row_no": index,
                "entity": f"thing:{index % 5}" if index else None,
                "name": name,
            }
            for index, name in enumerate(
                ["cobro", None, " ", "¿?", "queja", " QUEJA", "informacion", "error"]
                * 2
            )
        ],
        "etl_runs": [
            {"run_id": run_id, "started_at": at(100), "status": "RUNNING"}
            for run_id in ("run-z", "run-a", "run-y")
        ],
    }


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[Row]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)
