"""District lineage tests, mostly on synthetic returns with known renames and splits for the job to detect."""

import random
import string
from statistics import median_low

import pytest

from regionrisk.operators import lineage
from regionrisk.operators.lineage import (
    RIVALS,
    build_district_lineage,
    find_predecessors,
    find_respelling_candidates,
)
from regionrisk.operators.returns import get_latest_returns, build_year_panel
from regionrisk.plans.trends import district_lineage
from regionrisk.plans.trends_sql import DISTRICT_YEAR_COVERAGE
from regionrisk.rules import HIGH, LEVELS, YEARS
from regionrisk.schema import FEATURES
from regionrisk.sources.inputs import read_table
from regionrisk.sources.scratch import checkpoint
from tests.helpers import make_wide_row, connect_duckdb, collect_sorted_rows, table


def collect_successors(spark, records: list[dict]) -> dict:
    returns_df = table(spark, "crimes_wide", records)
    return {
        row.district: row
        for row in build_district_lineage(
            returns_df, build_year_panel(get_latest_returns(returns_df))
        ).collect()
    }


def make_district_return(
    district: str, year: int, sheet_number: int, feature_values
) -> dict:
    counts = dict(zip(FEATURES, map(int, feature_values)))
    return make_wide_row(
        "Goa",
        district,
        year,
        sheet_id=sheet_number * 10_000 + year,
        total_ipc=2 * sum(counts.values()),
        **counts,
    )


def test_history_is_inherited_across_successive_changes(spark):
    def generate_sheet_rows(year):
        name = "OLDTOWN" if year < 2005 else "OLDTOWNE" if year < 2008 else "RIVERSIDE"
        yield "FIRST", 10
        yield name, 1000 if year < 2011 else 750
        if year >= 2011:
            yield "HILLSIDE", 250
        yield "MIDDLE", 400
        yield "CLOSED" if year < 2007 else "UNRELATED", 20 if year < 2007 else 300
        yield "LAST", 1000

    successors = collect_successors(
        spark,
        [
            make_district_return(name, year, 1, [count] * 5)
            for year in YEARS
            for name, count in generate_sheet_rows(year)
        ],
    )
    assert {
        name: (row.predecessor, row.relation, row.share, row.origin)
        for name, row in successors.items()
    } == {
        "OLDTOWNE": ("OLDTOWN", "respelled", 1.0, "OLDTOWN"),
        "RIVERSIDE": ("OLDTOWNE", "renamed", 1.0, "OLDTOWN"),
        "HILLSIDE": ("RIVERSIDE", "split", 0.25, "OLDTOWN"),
    }
    assert (
        successors["HILLSIDE"].inherited_years,
        successors["HILLSIDE"].inherited_total,
    ) == (10, 10 * 5 * 250)
    assert (
        successors["RIVERSIDE"].inherited_years,
        successors["RIVERSIDE"].inherited_total,
    ) == (7, 7 * 5 * 1000)
    assert (
        successors["RIVERSIDE"].own_level != HIGH == successors["RIVERSIDE"].risk_level
    )


def test_detects_known_changes_despite_noise_closures_and_new_districts(spark):
    rng = random.Random(11)
    records = []
    expected_links = set()

    def make_random_name():
        return "".join(rng.choices(string.ascii_uppercase[:14], k=10))

    for sheet_number in range(30):
        change_types = ["steady"] * 12 + [
            "renamed",
            "respelled",
            "split",
            "closed",
            "founded",
        ]
        district_specs = []
        for change_type in rng.sample(change_types, len(change_types)):
            old_name, change_year, scale = (
                make_random_name(),
                rng.randrange(2003, 2013),
                rng.lognormvariate(4.5, 1),
            )
            new_name = (
                old_name + "A" if change_type == "respelled" else make_random_name()
            )
            base_counts = [scale * rng.uniform(0.5, 2) for _ in FEATURES]
            split_share = rng.uniform(0.3, 0.55)
            share_before, share_after = {
                "steady": (1, 1),
                "split": (1, 1 - split_share),
                "founded": (0, 1),
            }.get(change_type, (1, 0))
            district_specs.append(
                (old_name, base_counts, change_year, share_before, share_after)
            )
            if change_type in ("renamed", "respelled", "split"):
                district_specs.append(
                    (new_name, base_counts, change_year, 0, 1 - share_after)
                )
                expected_links.add((new_name, old_name, change_type))
        for year in YEARS:
            for (
                name,
                base_counts,
                change_year,
                share_before,
                share_after,
            ) in district_specs:
                factor = (
                    share_before if year < change_year else share_after
                ) * rng.lognormvariate(0, 0.1)
                if factor and rng.random() > 0.03:
                    records.append(
                        make_district_return(
                            name,
                            year,
                            sheet_number,
                            [
                                factor * v * rng.lognormvariate(0, 0.1)
                                for v in base_counts
                            ],
                        )
                    )

    detected_links = {
        (name, row.predecessor, row.relation)
        for name, row in collect_successors(spark, records + records[::50]).items()
    }
    assert len(detected_links & expected_links) >= 0.9 * len(expected_links)
    assert len(detected_links & expected_links) >= 0.95 * len(detected_links)


def test_sample_data_links_are_chronological_and_within_state(spark, tables):
    year_ranges = {
        (row[0], row[1]): row[2:4]
        for row in connect_duckdb(tables).sql(DISTRICT_YEAR_COVERAGE).fetchall()
    }
    links = district_lineage(spark, tables).collect()
    assert {link.relation for link in links} == {"respelled", "renamed", "split"}
    assert len({(link.state, link.district) for link in links}) == len(links)
    for link in links:
        first_year, last_year = year_ranges[link.state, link.predecessor]
        assert first_year < link.first_year == year_ranges[link.state, link.district][0]
        assert (last_year >= link.first_year) == (link.relation == "split")
        assert (
            0 < link.share <= 1
            and 1 <= link.inherited_years <= link.first_year - YEARS[0]
        )
        assert link.risk_level in LEVELS


@pytest.mark.parametrize("names", [[], ["OLDTOWN", "OLDTOWNE"]])
def test_links_are_still_reported_when_no_model_can_be_fitted(spark, names):
    successors = collect_successors(
        spark,
        [
            make_district_return(name, 2001 + offset, 1, [9] * 5)
            for offset, name in enumerate(names)
        ],
    )
    assert [(row.district, row.risk_level) for row in successors.values()] == [
        (name, None) for name in names[1:]
    ]


def test_detects_every_link_in_respelling_chain(spark):
    names = ["RAMPURA", "RAMPURE", "RAMPURI", "RAMPURO", "RAMPUR", "RAMPOUR"]
    successors = collect_successors(
        spark,
        [
            make_district_return(names[min((year - 2001) // 2, 5)], year, 1, [100] * 5)
            for year in YEARS
        ],
    )
    assert {name: row.predecessor for name, row in successors.items()} == dict(
        zip(names[1:], names)
    )


def test_numbered_zones_are_paired_by_size_without_cross_join(spark):
    old_names, new_names = (
        [f"ZONE {chr(base_code_point + offset)}" for offset in range(60)]
        for base_code_point in (0x4E00, 0x5000)
    )
    random.Random(1).shuffle(new_names)
    records = [
        make_district_return(
            name, year, len(old_names) * year + index, [100 + 10 * index] * 5
        )
        for year, names in ((2005, old_names), (2006, new_names))
        for index, name in enumerate(names)
    ]
    panel_df = build_year_panel(
        get_latest_returns(table(spark, "crimes_wide", records))
    )
    candidate_pairs = collect_sorted_rows(
        find_respelling_candidates(panel_df), "district", "predecessor"
    )
    assert set(zip(new_names, old_names)) <= set(candidate_pairs) and len(
        candidate_pairs
    ) <= 2 * RIVALS * len(new_names)


@pytest.mark.parametrize("block_rivals", [4, 128])
def test_noisy_numbered_zone_links_match_brute_force(spark, monkeypatch, block_rivals):
    monkeypatch.setattr(lineage, "BLOCK_RIVALS", block_rivals)
    rng = random.Random(5)
    records = []
    old_medians = {}
    new_medians = {}
    for zone in range(50):
        base_counts = rng.sample([40, 80, 160, 320, 640], 5)
        for medians, base_code_point, first_year in (
            (old_medians, 0x4E00, 2003 + zone % 2),
            (new_medians, 0x5000, 2007),
        ):
            name, yearly_counts = f"ZONE {chr(base_code_point + zone)}", []
            for year in range(first_year, first_year + 3):
                noisy_counts = [
                    v * rng.uniform(0.9, 1.1) * rng.choice([0, 4, *[1] * 14])
                    for v in base_counts
                ]
                # The last ten zones have identical counts, which forces a tie-break by name.
                records.append(
                    make_district_return(
                        name,
                        year,
                        len(records),
                        noisy_counts if zone < 40 else [250] * 5,
                    )
                )
                if year >= 2004:
                    yearly_counts.append(
                        [records[-1][measure] for measure in (*FEATURES, "total_ipc")]
                    )
            medians[name] = [
                median_low([count for count in counts if count] or [0])
                for counts in zip(*yearly_counts)
            ]

    def compute_mismatch(old_counts, new_counts):
        return round(
            sum(abs(a - b) for a, b in zip(old_counts, new_counts))
            / sum(old_counts + new_counts),
            9,
        )

    best_matches = [
        min(
            (
                compute_mismatch(old_medians[candidate], new_medians[name]),
                candidate,
                name,
            )
            for candidate in old_medians
        )
        for name in new_medians
    ]
    expected_links = {
        candidate: (name, candidate, "respelled", mismatch)
        for mismatch, candidate, name in sorted(best_matches, reverse=True)
        if mismatch <= 0.5
    }
    returns_df = table(spark, "crimes_wide", records)
    panel_df = checkpoint(build_year_panel(get_latest_returns(returns_df)))
    links = collect_sorted_rows(
        find_predecessors(returns_df, panel_df),
        "district",
        "predecessor",
        "relation",
        "mismatch",
    )
    assert links and sorted(links) == sorted(expected_links.values())
    candidate_pairs = collect_sorted_rows(
        find_respelling_candidates(panel_df), "district", "predecessor"
    )
    assert set(candidate_pairs) == {
        (name, candidate)
        for mismatch, candidate, name in best_matches
        if mismatch <= 0.5
    }


def test_links_are_independent_of_partitioning(spark, data_root, set_conf):
    returns_df = read_table(spark, str(data_root / "sf0.1"), "crimes_wide")
    results = []
    for num_partitions in (4, 7):
        set_conf(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        results.append(
            collect_sorted_rows(
                find_predecessors(
                    returns_df,
                    checkpoint(build_year_panel(get_latest_returns(returns_df))),
                )
            )
        )
    assert results[0] == results[1]
