from datetime import date

import pytest

from tests.brute_force import deliveries, services
from tests.brute_force.common import group_by, is_tract, known, table
from tests.support import assert_same_rows, run_reference_sql
from tractwise.plans.risk import tract_risk_profile


@pytest.mark.also_larger
def test_risk_profile_joins_all_sources(spark, data_dir, warehouse):
    life_expectancy = deliveries.get_life_expectancy_lookup(data_dir)
    source_rows = [
        *(
            row
            for row in run_reference_sql(data_dir, "survey_place_profile")
            if row["date"] == date(2024, 12, 31)
        ),
        *(
            {"geo_id": tract_id, "life_expectancy": life_expectancy[tract_id]}
            for tract_id in life_expectancy
        ),
        *(
            row | {"geo_id": "geoId/" + row["area_code"]}
            for row in deliveries.flood_exposure_rollup(data_dir)
        ),
        *(
            row | {"mean_radon": row["mean_result"]}
            for row in services.radon_by_tract(data_dir)
        ),
        *services.damage_by_tract(data_dir),
    ]
    defaults = dict.fromkeys(
        (
            "population",
            "pct_poor",
            "life_expectancy",
            "people_1pct",
            "mean_radon",
            "poverty_rank",
        )
    )
    defaults |= {"n_buildings": 0, "n_damaged": 0}
    tracts = {
        row["geo_id"]: row | defaults
        for row in table(data_dir, "geography_index")
        if is_tract(row["geo_id"])
    }
    for row in source_rows:
        tracts.get(row["geo_id"], {}).update(row)
    for county_tracts in group_by(
        tracts.values(), lambda tract: tract["geo_id"][:11]
    ).values():
        poverty_rates = [round(rate, 6) for rate in known(county_tracts, "pct_poor")]
        for tract in county_tracts:
            if tract["pct_poor"] is not None:
                tract["poverty_rank"] = 1 + sum(
                    rate > round(tract["pct_poor"], 6) for rate in poverty_rates
                )

    assert_same_rows(
        tract_risk_profile(spark, data_dir, warehouse.root), tracts.values()
    )
    assert warehouse.table_names() == ["tract_risk_profile"]
