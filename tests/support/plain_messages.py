"""Reference implementation that decodes messages and resolves their files and downloads one at a time."""

import base64
import json
from dataclasses import dataclass
from datetime import datetime

from countyworks.sources.tables import INCOME_COLUMNS
from tests.support import plain_files
from tests.support.plain_files import RACE_FIELDS, attempt
from tests.support.tables import at, read_rows

YEARS = [1989, 1993, *range(1995, 2019)]
SOURCE_TARGETS = {
    "STATE_NAMES": ("state_names", plain_files.state_names),
    "COUNTY_NAMES": ("county_names", plain_files.county_names),
    "POPULATION_BY_RACE": ("population_by_race", plain_files.population),
    "HOUSEHOLD_INCOME": (
        "SAIPE_household_income_poverty_estimates",
        plain_files.income,
    ),
    "PRIMARY_CARE_ACCESS": ("primary_care_access", plain_files.physicians),
    "COUNTY_ADJACENCY": ("county_adjacency", plain_files.adjacency),
    "CDC_COVID_DEATHS": ("covid_deaths", plain_files.covid_deaths),
    "URGENT_CARE_FACILITIES": (None, None),
}


def make_delivery(
    message_id: int, topic: str, fields: dict, minutes: float = 0
) -> dict:
    """Build a ``topic_messages`` row with a well-formed envelope."""
    payload = base64.b64encode(json.dumps(fields).encode()).decode()
    envelope = {
        "message": {"data": payload} if topic == "request" else {"attributes": fields}
    }
    return {
        "message_id": message_id,
        "topic": topic,
        "publish_time": at(minutes),
        "envelope": json.dumps(envelope),
    }


@dataclass
class Message:
    id: int
    time: datetime
    fields: dict
    reason: str | None

    @property
    def source(self):
        return self.fields.get("id")

    @property
    def bucket(self):
        return self.fields.get("gcs_bucket")

    def names_files(self) -> bool:
        required_fields = (
            ["fileprefix", "states"]
            if self.source == "PRIMARY_CARE_ACCESS"
            else ["filename"]
        )
        return all(name in self.fields for name in ["gcs_bucket", *required_fields])

    def files(self) -> dict[str, tuple[list[str], str | None]]:
        """Map each file name to its candidate URLs and query string."""
        url = self.fields.get("url")
        name = self.fields.get("filename")
        county_filter = "&for=county:*&in=state:*"
        if self.source == "HOUSEHOLD_INCOME":
            query = "get=" + ",".join(INCOME_COLUMNS).upper() + county_filter
            return {
                f"{name}_{year}.json": ([url], f"{query}&time={year}") for year in YEARS
            }
        if self.source == "PRIMARY_CARE_ACCESS":
            prefix = self.fields["fileprefix"]
            states = filter(None, self.fields["states"].split(","))
            return {
                f"{prefix}-{state}.xlsx": (
                    [
                        f"{url} {state} Data - {version}.xlsx"
                        for version in ("v1_0", "v1")
                    ],
                    None,
                )
                for state in states
            }
        queries = {
            "STATE_NAMES": "get=NAME&for=state:*",
            "COUNTY_NAMES": "get=NAME" + county_filter,
            "POPULATION_BY_RACE": "get=" + ",".join(RACE_FIELDS) + county_filter,
        }
        return {name: ([url], queries.get(self.source))}

    def winners(self, responses: dict[str, bytes]) -> dict[str, str | None]:
        """Map each file name to its first URL with a successful response, or None if there is none."""
        return {
            name: next(
                filter(
                    responses.__contains__,
                    (f"{url}?{query}" if query else url for url in urls),
                ),
                None,
            )
            for name, (urls, query) in self.files().items()
        }


def read_successful_responses(location) -> dict[str, bytes]:
    responses = read_rows(location, "source_responses")
    return {
        row["address"]: row["content"] or b""
        for row in responses
        if (row["http_status"] or 999) < 400
    }


def messages(location, topic: str) -> list[Message]:
    rows = {
        row["message_id"]: row
        for row in read_rows(location, "topic_messages")
        if row["topic"] == topic
    }
    return [
        Message(key, row["publish_time"], *_decode_envelope(row["envelope"], topic))
        for key, row in rows.items()
    ]


def read_valid_messages(location, topic: str) -> list[Message]:
    candidates = (
        message
        for message in messages(location, topic)
        if not message.reason and message.names_files()
    )
    return [
        message
        for message in candidates
        if topic == "notice" or "url" in message.fields
    ]


def _as_object(value) -> dict | None:
    return value if isinstance(value, dict) else None


def _decode_payload(data) -> dict | None:
    plain_files.require(isinstance(data, str))
    return _as_object(json.loads(base64.b64decode(data, validate=True).decode()))


def _decode_envelope(envelope: str | None, topic: str) -> tuple[dict, str | None]:
    message = _as_object(
        (_as_object(attempt(json.loads, envelope or "")) or {}).get("message")
    )
    if message is None:
        return {}, "no_message"
    if topic == "request" and "data" not in message:
        return {}, "no_data"
    raw_fields = (
        attempt(_decode_payload, message["data"])
        if topic == "request"
        else _as_object(message.get("attributes"))
    )
    if raw_fields is None:
        return {}, "bad_payload" if topic == "request" else "no_attributes"
    fields = {key: value for key, value in raw_fields.items() if isinstance(value, str)}
    if "id" not in raw_fields or "gcs_bucket" not in raw_fields:
        return fields, "missing_field"
    return fields, None if fields.get("id") in SOURCE_TARGETS else "unknown_id"
