"""Fragments of the DuckDB statements in the `*_sql` modules.

Those statements say the same as the queries in the most direct way, with no thought for scale. They
share no code or values with the library, so the tests can hold one against the other.
"""

FEATURES = "theft, hurt, other_theft, auto_theft, burglary"
MEASURES = f"murder, rape, dowry_deaths, {FEATURES}, total_ipc"
FEATURE_HEADERS = (
    "['THEFT', 'HURT/GREVIOUS HURT', 'OTHER THEFT', 'AUTO THEFT', 'BURGLARY']"
)
TOTAL = "(theft + hurt + other_theft + auto_theft + burglary)"
IS_DETAIL = "(district <> '' AND upper(district) NOT LIKE '%TOTAL%')"
BAND_EXPR = "CASE WHEN total > 15000 THEN 3 WHEN total > 8000 THEN 2 ELSE 1 END"
IS_FORCED = (
    "state IN ('Maharashtra', 'Delhi', 'Uttar Pradesh', 'Madhya Pradesh', 'Bihar')"
)


def render_per_column(
    template: str, columns: str = FEATURES, separator: str = ", "
) -> str:
    """The template once per column, with `{c}` its name and `{i}` its position from 1."""
    return separator.join(
        template.format(c=name, i=place)
        for place, name in enumerate(columns.split(", "), 1)
    )


FEATURE_SUMS = render_per_column("coalesce(sum({c}), 0)::BIGINT AS {c}")


def strip_whitespace(text: str) -> str:
    """The text without outer Unicode white space."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def canonical_state(raw: str = "state") -> str:
    """The canonical name of a state."""
    cleaned = strip_whitespace(
        f"replace(replace(upper(coalesce({raw}, '')), '&', ' & '), '  ', ' ')"
    )
    return rf"""list_transform([{cleaned}], lambda s: CASE
        WHEN s LIKE '%DELHI%' THEN 'Delhi'
        WHEN s LIKE '%A & N%' THEN 'A & N Islands'
        WHEN s LIKE '%D & N%' THEN 'D & N Haveli'
        WHEN s LIKE '%DAMAN%' THEN 'Daman & Diu'
        WHEN s LIKE '%JAMMU%' THEN 'Jammu and Kashmir'
        WHEN regexp_matches(s, 'ODISHA|ORISSA') THEN 'Orissa'
        WHEN regexp_matches(s, 'UTTARAKHAND|UTTARANCHAL') THEN 'Uttaranchal'
        ELSE array_to_string(list_transform(string_split(s, ''), lambda letter, i:
            CASE WHEN i > 1 AND regexp_matches(s[i - 1], '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]')
                 THEN lower(letter) ELSE letter END), '')
        END)[1]"""


def canonical_district(raw: str = "district") -> str:
    """The canonical name of a district."""
    cleaned = strip_whitespace(f"translate(upper(coalesce({raw}, '')), '-.', ' ')")
    return f"""list_transform([{cleaned}], lambda d: CASE
        WHEN regexp_matches(d, 'GRP|RLY') THEN 'G.R.P. (RAILWAY)'
        WHEN d LIKE '%CAW%' THEN 'C.A.W.'
        WHEN d LIKE '%EOW%' THEN 'E.O.W.'
        WHEN d LIKE '%STF%' THEN 'S.T.F.'
        ELSE d END)[1]"""


def with_canonical_state(rows: str) -> str:
    """The rows with their state made canonical."""
    return (
        f"SELECT * REPLACE ({canonical_state('raw.state')} AS state) FROM ({rows}) raw"
    )


def with_canonical_names(rows: str) -> str:
    """The rows with both names made canonical."""
    return f"SELECT * REPLACE ({canonical_district('raw.district')} AS district) FROM ({with_canonical_state(rows)}) raw"


def score(level: str = "risk_level") -> str:
    """The score of a risk level."""
    return f"CASE {level} WHEN 'High Risk' THEN 3 WHEN 'Medium Risk' THEN 2 WHEN 'Low Risk' THEN 1 ELSE 0 END"


def state_level(
    forced: str = IS_FORCED, high: float = 1.5, medium: float = 1.05
) -> str:
    """The risk level that a state's `mean_score` reaches."""
    return f"""CASE WHEN ({forced}) OR mean_score >= {high}::DOUBLE THEN 'High Risk'
        WHEN mean_score >= {medium}::DOUBLE THEN 'Medium Risk' ELSE 'Low Risk' END"""


def with_inherited_state(report: str) -> str:
    """The report, with a copy for the new state if that has no row."""
    return f"""
WITH own AS MATERIALIZED ({report})
SELECT *, NULL::VARCHAR AS inherited_from FROM own
UNION ALL
SELECT * REPLACE ('Telangana' AS state), own.state FROM own
WHERE own.state = 'Andhra Pradesh' AND 'Telangana' NOT IN (SELECT state FROM own)"""


def top_districts_by_total(totals: str, count: int) -> str:
    """The first districts by descending `total`, numbered."""
    return f"""
SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, state NULLS FIRST, district)::INTEGER AS position,
       state, district, total
FROM ({totals}) QUALIFY position <= {count}"""


def hotspots(totals: str) -> str:
    """The 15 worst districts with their relative size and band."""
    return f"""
SELECT *, 100.0::DOUBLE * total / nullif(max(total) OVER (), 0) AS pct_of_max, {BAND_EXPR} AS band
FROM ({top_districts_by_total(totals, 15)})"""


CRIME_TYPE = strip_whitespace("upper(crime_type)")
IS_FEATURE_ENTRY = f"list_contains({FEATURE_HEADERS}, {CRIME_TYPE})"
DETAIL_RETURNS = f"SELECT * FROM crimes_wide WHERE {IS_DETAIL}"
DETAIL_ENTRIES = f"SELECT * FROM crimes_long WHERE {IS_DETAIL}"
REPORTED_ENTRIES = with_canonical_names(with_canonical_state(DETAIL_ENTRIES))
