import random

import pytest
from pyspark.sql import functions as F

from regionrisk.functions.names import (
    canonical_district,
    canonical_state,
    is_detail,
    split_risk_key,
)
from regionrisk.functions.text import WHITE_SPACE, strip, title_case
from regionrisk.sources.inputs import create_local_dataframe

STATE_CASES = {
    None: "",
    "": "",
    "DELHI UT": "Delhi",
    "A&N ISLANDS": "A & N Islands",
    "A & N ISLANDS": "A & N Islands",
    "d&n haveli": "D & N Haveli",
    "DAMAN&DIU": "Daman & Diu",
    "JAMMU & KASHMIR": "Jammu and Kashmir",
    "ODISHA": "Orissa",
    "UTTARAKHAND": "Uttaranchal",
    "\t west bengal\xa0": "West Bengal",
    "TAMIL  NADU": "Tamil Nadu",
    "TAMIL   NADU": "Tamil  Nadu",
    "NORTH-EAST (UT)": "North-East (Ut)",
    "straße 2nd": "Strasse 2Nd",
    "DADRA & NAGAR HAVELI": "A & N Islands",
    "ANDAMAN & NICOBAR ISLANDS": "Daman & Diu",
}
DISTRICT_CASES = {
    None: "",
    " .- ": "",
    "Ajmer G.R.P.": "G.R.P. (RAILWAY)",
    "GUNTAKAL RLY.": "G.R.P. (RAILWAY)",
    "RAILWAYS": "RAILWAYS",
    "c.a.w. cell": "C.A.W.",
    "EOW": "E.O.W.",
    "S.T.F.": "S.T.F.",
    "STF RLY": "G.R.P. (RAILWAY)",
    "CAWNPORE": "C.A.W.",
    "North-West": "NORTH WEST",
    "N.C. HILLS": "NC HILLS",
    "A - B": "A   B",
    "tīnū\xa0": "TĪNŪ",
}


def evaluate(spark, column_fn, texts) -> dict:
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [(canonical_state, STATE_CASES), (canonical_district, DISTRICT_CASES)],
)
def test_canonical_names(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


def test_canonical_district_is_idempotent(spark):
    assert evaluate(spark, canonical_district, DISTRICT_CASES.values()) == {
        name: name for name in DISTRICT_CASES.values()
    }


def test_aliases_can_be_overridden_or_disabled(spark):
    name = "ANDAMAN & NICOBAR"
    assert evaluate(
        spark, lambda state: canonical_state(state, [("ANDAMAN", "Islands")]), [name]
    ) == {name: "Islands"}
    assert evaluate(spark, lambda state: canonical_state(state, []), [name]) == {
        name: "Andaman & Nicobar"
    }


def test_text_cleaning_matches_python_str_methods(spark):
    rng = random.Random(1)
    alphabet = "ABab  ÖéĀЖж-'(2$\\गो" + WHITE_SPACE[::4]
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(2000)}
    assert evaluate(spark, title_case, texts) == {text: text.title() for text in texts}
    assert evaluate(spark, strip, texts) == {text: text.strip() for text in texts}


def test_is_detail_rejects_missing_districts_and_subtotals(spark):
    expected = {
        None: False,
        "": False,
        "zz Total": False,
        "TOTALPUR": False,
        " ": True,
        "North": True,
    }
    assert evaluate(spark, is_detail, expected) == expected


def test_split_risk_key_drops_text_after_second_separator(spark):
    parts = evaluate(
        spark, lambda key: F.array(*split_risk_key(key)), ["Goa|North|East", "|"]
    )
    assert parts == {"Goa|North|East": ["Goa", "North"], "|": ["", ""]}
