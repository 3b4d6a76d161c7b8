"""Layout definitions for the CSV sources."""

import csv
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class CsvLayout:
    """A CSV source's fields in file order, each mapped to its data type, or to None if it is not loaded."""

    name: str
    fields: Mapping[str, str | None]

    @property
    def table(self) -> str:
        """Name of the raw table that the source is loaded into."""
        return f"raw_{self.name}"

    @property
    def archive(self) -> str:
        """Name of the table that archives the source's deliveries, one row per line."""
        return f"{self.name}_csv"

    @property
    def columns(self) -> dict[str, str]:
        """Names and types of the loaded columns."""
        return {
            column_name(field): data_type
            for field, data_type in self.fields.items()
            if data_type
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def arranged_as(self, header: str) -> "CsvLayout":
        """Return a layout that loads the same columns from files with reordered or extra header fields."""
        fields = next(csv.reader([header.removeprefix("\ufeff")]))
        names = [column_name(field) for field in fields]
        if len(set(names)) < len(names):
            raise ValueError(f"The {self.name} header names a field twice")
        if missing := [name for name in self.columns if name not in names]:
            raise ValueError(f"The {self.name} header lacks {', '.join(missing)}")
        return CsvLayout(
            self.name,
            {field: self.columns.get(name) for field, name in zip(fields, names)},
        )


def column_name(field: str) -> str:
    """Convert a CSV header field to its column name."""
    return field.lower().replace("-", "_")


FLIGHTS = CsvLayout(
    "flights",
    {
        "YEAR": "int",
        "MONTH": "int",
        "DAY": "int",
        "DAY_OF_WEEK": "int",
        "AIRLINE": "string",
        "FLIGHT_NUMBER": "string",
        "TAIL_NUMBER": "string",
        "ORIGIN_AIRPORT": "string",
        "DESTINATION_AIRPORT": "string",
        "GATE": None,
        "SCHEDULED_DEPARTURE": "double",
        "DEPARTURE_DELAY": "double",
        "TAXI_OUT": "double",
        "AIR_TIME": "double",
        "DISTANCE": "int",
        "TAXI_IN": "double",
        "ARRIVAL_DELAY": "double",
        "DIVERTED": "int",
        "CANCELLED": "int",
        "CANCELLATION_REASON": "string",
        "REMARK": None,
        "AIR_SYSTEM_DELAY": "double",
        "SECURITY_DELAY": "double",
        "AIRLINE_DELAY": "double",
        "LATE_AIRCRAFT_DELAY": "double",
        "WEATHER_DELAY": "double",
    },
)

AIRPORTS = CsvLayout(
    "airports",
    {
        "IATA_CODE": "string",
        "AIRPORT": "string",
        "CITY": "string",
        "STATE": "string",
        "COUNTRY": "string",
        "LATITUDE": None,
        "LONGITUDE": None,
    },
)

REGISTRY = CsvLayout(
    "registry",
    {
        "N-NUMBER": "string",
        "SERIAL": None,
        "MFR": "string",
        "MODEL": "string",
        "TYPE-ENG": "int",
        "AC-WEIGHT": "string",
        "NO-SEATS": "int",
        "STATUS": None,
    },
)

AIRCRAFT_DB = CsvLayout(
    "aircraft_db",
    {
        "hexcode": None,
        "registration": "string",
        "manufacturericao": "string",
        "manufacturername": "string",
        "model": "string",
        "notes": None,
        "built": "string",
    },
)

LAYOUTS = (FLIGHTS, AIRPORTS, REGISTRY, AIRCRAFT_DB)
