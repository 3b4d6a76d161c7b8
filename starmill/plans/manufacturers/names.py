"""Collect raw manufacturer names and apply rule-based normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    transform,
    upper,
    when,
)

from starmill.functions import company_names, built_once
from starmill.functions.text import strip_white_space
from starmill.plans.staging.aircraft import database_manufacturer

# Substrings that identify a manufacturer anywhere in a name. These take precedence over all keywords.
SUBSTRING_RULES = {"MCDONNELL": "MCDONNELL DOUGLAS", "MDD": "MCDONNELL DOUGLAS"}

# Major manufacturers, then kit and vintage aircraft families, in order of precedence.
KEYWORDS = (
    "BOEING",
    "AIRBUS",
    "EMBRAER",
    "BOMBARDIER",
    "ATR",
    "SAAB",
    "CESSNA",
    "PIPER",
    "BEECH",
    "HAWKER",
    "GULFSTREAM",
    "DASSAULT",
    "LEARJET",
    "CIRRUS",
    "MOONEY",
    "GRUMMAN",
    "TEXTRON",
    "LOCKHEED",
    "BELL",
    "ROBINSON",
    "SIKORSKY",
    "EUROCOPTER",
    "AGUSTA",
    "BABY ACE",
    "VANS",
    "ZENITH",
    "PITTS",
    "GLASAIR",
    "LANCAIR",
    "RUTAN",
    "SONEX",
    "KITFOX",
    "THORP",
    "PIETENPOL",
    "CUBCRAFTERS",
    "AERONCA",
    "TAYLORCRAFT",
    "STINSON",
    "LUSCOMBE",
    "CHAMPION",
)

# Keywords that are reported under another manufacturer's name.
MERGED_MANUFACTURERS = {"HAWKER": "BEECH"}

# Legal forms and other words that do not distinguish companies, and those also appended without a space.
STOP_WORDS = (
    "INC",
    "INCORPORATED",
    "CORP",
    "CORPORATION",
    "CO",
    "LLC",
    "LTD",
    "LIMITED",
    "COMPANY",
    "THE",
    "SA",
    "SAS",
    "GMBH",
    "PLC",
    "GROUP",
    "INDUSTRIE",
    "INDUSTRIES",
    "DIVISION",
    "DIV",
    "PHILADELPHIA",
)
CONCATENATED_SUFFIXES = ("LLC", "INC", "CORP")


def count_manufacturer_names(
    registry_df: DataFrame, aircraft_db_df: DataFrame
) -> DataFrame:
    """Count rows per upper-cased, trimmed name in both raw tables, as (mfr_raw, registry_rows, db_rows)."""
    raw_names_df = (
        registry_df.selectExpr("mfr AS spelling", "true AS in_registry")
        .union(aircraft_db_df.select(database_manufacturer(), lit(False)))
        .filter("spelling IS NOT NULL")
    )
    return raw_names_df.groupBy(
        strip_white_space(upper("spelling")).alias("mfr_raw")
    ).agg(
        expr("count_if(in_registry) AS registry_rows"),
        expr("count_if(NOT in_registry) AS db_rows"),
    )


@built_once
def known_name() -> Column:
    """Return the manufacturer that the substring and keyword rules assign to `mfr_raw`, or null."""
    raw_name = col("mfr_raw")
    substring_matches = [
        when(raw_name.contains(substring), mfr)
        for substring, mfr in SUBSTRING_RULES.items()
    ]
    keyword = company_names.first_keyword(raw_name, KEYWORDS)
    merged_matches = [
        when(keyword == old_name, new_name)
        for old_name, new_name in MERGED_MANUFACTURERS.items()
    ]
    return coalesce(*substring_matches, *merged_matches, keyword)


@built_once
def base_name() -> Column:
    """Strip legal forms and punctuation from `mfr_raw`. The result may be empty."""
    return company_names.base_name("mfr_raw", STOP_WORDS, CONCATENATED_SUFFIXES)


def apply_rules(names_df: DataFrame) -> DataFrame:
    """Return each `mfr_raw` with its `known_name`, or with its `base_name` if no rule matches."""
    labeled_df = names_df.select("mfr_raw", known_name().alias("known_name"))
    return labeled_df.withColumn("base_name", when(isnull("known_name"), base_name()))


def find_loose_matches(name_counts_df: DataFrame) -> DataFrame:
    """Return (mfr_raw, known_name, source_rows) for names that match a rule only inside a longer word.

    Some are typos that the rules are meant to catch. Others are different companies, like `BELLANCA` and `BELL`.
    """
    rules = (
        {keyword: keyword for keyword in KEYWORDS}
        | MERGED_MANUFACTURERS
        | SUBSTRING_RULES
    )
    mfr_by_keyword = map_from_arrays(lit(list(rules)), lit(list(rules.values())))
    whole_word_mfrs = transform(
        company_names.find_whole_words("mfr_raw", list(rules)),
        lambda word: mfr_by_keyword[word],
    )
    loose_df = name_counts_df.withColumn("known_name", known_name()).filter(
        ~array_contains(whole_word_mfrs, col("known_name"))
    )
    return loose_df.selectExpr(
        "mfr_raw", "known_name", "registry_rows + db_rows AS source_rows"
    )
