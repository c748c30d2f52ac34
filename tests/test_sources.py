"""Reading raw exports from CSV: header normalisation, quoting and required columns."""

from __future__ import annotations

import os

import pytest

from estatelens.operators import cleaning
from estatelens.sources.tables import CLIENT_COLUMNS, MissingColumnsError, read_raw

HEADER = " Row_Order ,CLIENT_ID,client_type,gender,country,region,date_of_birth,acquisition_purpose,loan_applied,referral_channel,satisfaction_score,agent_notes\n"


def _write(folder: str, text: str) -> str:
    path = os.path.join(folder, "clients.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_export_reads_as_text_with_quotes_and_newlines(spark, scratch_dir):
    # Made-up client rows; the notes field spans two lines and holds doubled quotes.
    body = (
        '1,C1, company ,f,USA,lake vale,1980-03-04,investment,yes,walk-in,4,"said ""call me""\nlater"\n'
        "2,C1,Individual,M,Canada,Quebec,03/04/1980,Home,No,Website,NA,\n"
        "3,C2,Individual,M,Canada,Quebec,not a date,Home,No,Website,5d,\n"
    )
    df = read_raw(spark, _write(scratch_dir, HEADER + body), CLIENT_COLUMNS, "clients", fmt="csv", multi_line=True)
    assert df.columns[:2] == ["row_order", "client_id"]
    assert dict(df.dtypes)["row_order"] == "bigint"
    clean = {r["row_order"]: r for r in cleaning.clean_clients(df).collect()}
    assert sorted(clean) == [1, 3]
    assert clean[1]["client_type"] == "Company" and clean[1]["referral_channel"] == "Walk-In"
    assert clean[1]["agent_notes"] == 'said "call me"\nlater'
    assert clean[3]["date_of_birth"] is None and clean[3]["satisfaction_score"] == 4.0


def test_missing_required_column_is_an_error(spark, scratch_dir):
    path = _write(scratch_dir, "row_order,client_id\n1,C1\n")
    with pytest.raises(MissingColumnsError):
        read_raw(spark, path, CLIENT_COLUMNS, "clients", fmt="csv")


def test_colliding_headers_are_an_error(spark, scratch_dir):
    path = _write(scratch_dir, HEADER.rstrip("\n") + ",client_id \n")
    with pytest.raises(MissingColumnsError):
        read_raw(spark, path, CLIENT_COLUMNS, "clients", fmt="csv")


def test_plain_exports_reach_the_master_table_in_file_order(spark, scratch_dir):
    from estatelens.plans.cleaning_jobs import master_from_csv

    # Made-up exports: no row order, mixed header case, and a client in two files.
    header = "CLIENT_ID, Client_Type,gender,country,region,date_of_birth,acquisition_purpose,loan_applied,referral_channel,satisfaction_score\n"
    files = {"b.csv": "C1,Company,M,Canada,Quebec,,Home,No,Website,1\n", "a.csv": "C2,Individual,F,Spain,,,Home,No,Website,2\nC1,Individual,F,Spain,,,Home,No,Website,3\n"}
    clients, listings = os.path.join(scratch_dir, "clients"), os.path.join(scratch_dir, "listings")
    os.makedirs(clients)
    os.makedirs(listings)
    for name, body in files.items():
        with open(os.path.join(clients, name), "w", encoding="utf-8") as f:
            f.write(header + body)
    with open(os.path.join(listings, "l.csv"), "w", encoding="utf-8") as f:
        f.write("listing_id,client_ref,sale_price,floor_area_sqft,transaction_date,listing_status,unit_category\n")
        f.write('1,C1,"$1,000",10,2020-01-01,Sold,Villa\n2,C1,' + "9" * 30 + ",20,,sold,\n")
    got = {r["client_id"]: r for r in master_from_csv(spark, clients, listings).collect()}
    assert (got["C1"]["client_type"], got["C1"]["satisfaction_score"], got["C1"]["num_properties"]) == ("Individual", 3.0, 2)
    assert got["C1"]["total_investment"] == pytest.approx(1e30) and got["C2"]["num_properties"] == 0
