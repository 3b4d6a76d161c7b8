import csv
import gzip
import re

import pytest
from starmill.sources.layouts import AIRPORTS, CsvLayout

PARTS = CsvLayout(
    "parts", {"NAME": "string", "NOTE": None, "IN-STOCK": "int", "WEIGHT": "double"}
)
PAIRS = CsvLayout("pairs", {"A": "string", "B": "string"})


def test_layout_matches_reordered_header():
    reordered_layout = PARTS.arranged_as("weight,Extra,in-stock,NAME")
    assert list(reordered_layout.fields.values()) == ["double", None, "int", "string"]
    with pytest.raises(ValueError, match="lacks city"):
        AIRPORTS.arranged_as("IATA_CODE,AIRPORT,STATE,COUNTRY")
