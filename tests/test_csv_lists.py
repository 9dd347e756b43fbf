"""The atlas and the taxonomy as CSV files; their rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from wattlake.sources.lists import read_csv_rows, read_fuel_taxonomy, read_plant_atlas


def test_atlas_file_keeps_its_order(spark, tmp_path):
    file = tmp_path / "atlas.csv"
    file.write_text('Plant_Code,Plant_Name,County,State,Longitude,Latitude\n7,"Two\nlines, ""quoted""",NA,Texas,-97.5,31.25\n7,B,Bell,TEXAS,,\n3,C,,Ohio,x,40\n')
    rows = read_plant_atlas(read_csv_rows(spark, str(file))).orderBy("seq").collect()
    assert [(r.seq, r.plant_code, r.county, r.state_name) for r in rows] == [(1, 7, None, "Texas"), (2, 7, "Bell", "TEXAS"), (3, 3, None, "Ohio")]
    assert [(r.longitude, r.latitude) for r in rows] == [(Decimal("-97.5"), Decimal("31.25")), (None, None), (None, Decimal(40))]


def test_taxonomy_file_has_the_columns_of_the_stored_table(spark, tmp_path):
    file = tmp_path / "fuels.csv"
    file.write_text("id,Symbol,Description,Category,Subcategory\n2,NG,gas,Fossil,Gas\n1,SUN,sun,Renewable,\n")
    rows = read_fuel_taxonomy(read_csv_rows(spark, str(file))).orderBy("seq").collect()
    assert [tuple(r) for r in rows] == [(1, 2, "NG", "Fossil", "Gas"), (2, 1, "SUN", "Renewable", None)]
