"""Every job with a SQL statement of its result is compared with DuckDB.

The SQL beside each job is written independently (native ``ALL``, ``ANY``,
``NOT IN``, ``INTERSECT``, window ranks, recounts) and run over the same
Parquet tables.
"""

from __future__ import annotations

import pytest

from tessera.plans import banking, catalogue, grid, integrity, sales, staff, staff_changes, stock, travel
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

CASES = [
    (stock.dealers_above_average_stock, stock.DEALERS_ABOVE_AVERAGE_STOCK_SQL, ["cifc", "nombrec", "total_stock"]),
    (stock.stock_in_range, stock.STOCK_IN_RANGE_SQL, ["cifc", "codcoche", "cantidad"]),
    (stock.negative_stock, stock.NEGATIVE_STOCK_SQL, ["cifc", "codcoche", "cantidad"]),
    (stock.restock_sold_pairs, stock.RESTOCK_SOLD_PAIRS_SQL, ["cifc", "codcoche", "cantidad"]),
    (stock.dealer_stock_report, stock.DEALER_STOCK_REPORT_SQL, ["position", "cifc", "line"]),
    (sales.current_sales_snapshot, sales.CURRENT_SALES_SNAPSHOT_SQL,
     ["venta_id", "cifc", "dni", "codcoche", "color", "fecha", "importe", "registrado"]),
    (sales.sales_with_buyer, sales.SALES_WITH_BUYER_SQL, ["venta_id", "dni", "nombre", "apellido"]),
    (sales.sale_details, sales.SALE_DETAILS_SQL, ["venta_id", "nombrec", "apellido", "nombrech", "nombrem", "cantidad"]),
    (sales.sales_with_stock_row, sales.SALES_WITH_STOCK_ROW_SQL, ["venta_id", "cifc", "codcoche", "cantidad"]),
    (sales.same_city_sales, sales.SAME_CITY_SALES_SQL, ["venta_id", "cifc", "dni", "city"]),
    (sales.models_sold_in_city, sales.MODELS_SOLD_IN_CITY_SQL, ["codcoche", "nombrech", "modelo"]),
    (sales.buyers_with_sale_above, sales.BUYERS_WITH_SALE_ABOVE_SQL, ["dni", "nombre", "apellido"]),
    (sales.dealers_without_sales, sales.DEALERS_WITHOUT_SALES_SQL, ["cifc", "nombrec"]),
    (sales.buyers_of_both_colours, sales.BUYERS_OF_BOTH_COLOURS_SQL, ["dni"]),
    (sales.buyers_only_at_dealer, sales.BUYERS_ONLY_AT_DEALER_SQL, ["dni"]),
    (sales.buyers_never_in_colour, sales.BUYERS_NEVER_IN_COLOUR_SQL, ["dni", "nombre", "apellido"]),
    (sales.peers_of_buyer, sales.PEERS_OF_BUYER_SQL, ["dni"]),
    (sales.sales_by_dealer_year, sales.SALES_BY_DEALER_YEAR_SQL, ["cifc", "sale_year", "num_sales", "total_importe"]),
    (sales.buyers_by_purchase_count, sales.BUYERS_BY_PURCHASE_COUNT_SQL, ["dni", "num_sales"]),
    (sales.dealers_with_outlier_sale, sales.DEALERS_WITH_OUTLIER_SALE_SQL, ["cifc", "max_importe", "mean_importe"]),
    (sales.dealer_mean_price_range, sales.DEALER_MEAN_PRICE_RANGE_SQL, ["lowest_mean", "highest_mean"]),
    (sales.sales_above_mean_price, sales.SALES_ABOVE_MEAN_PRICE_SQL, ["venta_id", "importe"]),
    (sales.cheapest_sales, sales.CHEAPEST_SALES_SQL, ["venta_id", "importe"]),
    (sales.dearest_sales, sales.DEAREST_SALES_SQL, ["position", "venta_id", "importe"]),
    (sales.latest_sales_page, sales.LATEST_SALES_PAGE_SQL, ["position", "venta_id", "fecha"]),
    (sales.buyers_ranked_skip_take, sales.BUYERS_RANKED_SKIP_TAKE_SQL, ["dni", "num_sales"]),
    (sales.busiest_buyers_named, sales.BUSIEST_BUYERS_NAMED_SQL, ["position", "dni", "nombre", "apellido", "num_sales"]),
    (sales.buyers_in_both_years, sales.BUYERS_IN_BOTH_YEARS_SQL, ["dni"]),
    (sales.buyers_lost_next_year, sales.BUYERS_LOST_NEXT_YEAR_SQL, ["dni"]),
    (sales.sales_in_window, sales.SALES_IN_WINDOW_SQL, ["venta_id", "fecha"]),
    (sales.busiest_buyers_sales, sales.BUSIEST_BUYERS_SALES_SQL, ["venta_id", "dni", "cifc", "codcoche"]),
    (sales.dealer_sales_counts, sales.DEALER_SALES_COUNTS_SQL, ["cifc", "nombrec", "num_sales"]),
    (sales.buyers_below_lowest_dealer_mean, sales.BUYERS_BELOW_LOWEST_DEALER_MEAN_SQL, ["dni", "nombre", "apellido", "mean_importe"]),
    (sales.buyer_sale_in_year, sales.BUYER_SALE_IN_YEAR_SQL, ["dni", "status", "venta_id"]),
    (sales.dealer_sales_report, sales.DEALER_SALES_REPORT_SQL,
     ["position", "cifc", "nombrec", "num_sales", "total_importe", "details"]),
    (catalogue.buyer_surname_city, catalogue.BUYER_SURNAME_CITY_SQL, ["surname", "city"]),
    (catalogue.distinct_model_trims, catalogue.DISTINCT_MODEL_TRIMS_SQL, ["nombrech", "modelo"]),
    (catalogue.models_with_trim, catalogue.MODELS_WITH_TRIM_SQL, ["codcoche", "nombrech", "modelo"]),
    (catalogue.buyers_with_surname_prefix, catalogue.BUYERS_WITH_SURNAME_PREFIX_SQL, ["dni", "apellido"]),
    (catalogue.makes_per_model_name, catalogue.MAKES_PER_MODEL_NAME_SQL, ["nombrech", "num_makes"]),
    (catalogue.models_offered_by_other_make, catalogue.MODELS_OFFERED_BY_OTHER_MAKE_SQL, ["codcoche", "nombrech", "modelo", "cifm"]),
    (catalogue.make_pairs_in_city, catalogue.MAKE_PAIRS_IN_CITY_SQL, ["cifm_a", "cifm_b", "city"]),
    (catalogue.makes_and_dealers_apart, catalogue.MAKES_AND_DEALERS_APART_SQL, ["cifm", "cifc"]),
    (catalogue.dealer_and_make_cities, catalogue.DEALER_AND_MAKE_CITIES_SQL, ["city"]),
    (catalogue.dealers_by_city, catalogue.DEALERS_BY_CITY_SQL, ["position", "cifc", "ciudadc"]),
    (integrity.sales_key_violations, integrity.SALES_KEY_VIOLATIONS_SQL, ["cifc", "dni", "codcoche", "num_rows"]),
    (integrity.model_trim_duplicates, integrity.MODEL_TRIM_DUPLICATES_SQL, ["nombrech", "modelo", "num_rows"]),
    (integrity.sales_missing_values, integrity.SALES_MISSING_VALUES_SQL, ["venta_id", "registrado", "column_name"]),
    (integrity.sales_unknown_model, integrity.SALES_UNKNOWN_MODEL_SQL, ["venta_id", "registrado", "codcoche"]),
    (integrity.conform_buyers, integrity.CONFORM_BUYERS_SQL, ["dni", "nombre", "apellido", "ciudad", "reject_reason"]),
    (integrity.load_dealer_tables, integrity.LOAD_DEALER_TABLES_SQL, ["table_name", "rows_in", "rows_published", "rows_quarantined"]),
    (integrity.validate_dealer_schema, integrity.VALIDATE_DEALER_SCHEMA_SQL, ["constraint_name", "table_name", "violations"]),
    (integrity.link_cardinalities, integrity.LINK_CARDINALITIES_SQL,
     ["link_name", "max_right_per_left", "max_left_per_right", "cardinality"]),
    (staff.raise_sales_reps, staff.RAISE_SALES_REPS_SQL, ["employee_id", "job_id", "salary", "commission_pct"]),
    (staff.drop_high_commission, staff.DROP_HIGH_COMMISSION_SQL, ["employee_id", "commission_pct"]),
    (staff.departments_with_counter, staff.DEPARTMENTS_WITH_COUNTER_SQL,
     ["department_id", "department_name", "manager_id", "building", "num_employees"]),
    (staff.well_paid, staff.WELL_PAID_SQL, ["employee_id", "salary"]),
    (staff.reps_or_commissioned_below, staff.REPS_OR_COMMISSIONED_BELOW_SQL, ["employee_id", "job_id", "commission_pct", "salary"]),
    (staff.managed_without_commission, staff.MANAGED_WITHOUT_COMMISSION_SQL, ["employee_id", "manager_id"]),
    (staff.paid_above_manager, staff.PAID_ABOVE_MANAGER_SQL, ["employee_id", "manager_id", "salary", "manager_salary", "gap"]),
    (staff.jobs_by_building, staff.JOBS_BY_BUILDING_SQL, ["job_id", "building"]),
    (staff.departments_natural_employees, staff.DEPARTMENTS_NATURAL_EMPLOYEES_SQL,
     ["department_id", "manager_id", "department_name", "employee_id"]),
    (staff.salaries_outside_band, staff.SALARIES_OUTSIDE_BAND_SQL, ["employee_id", "job_id", "salary", "min_salary", "max_salary"]),
    (staff.band_breaches_after_raise, staff.BAND_BREACHES_AFTER_RAISE_SQL,
     ["employee_id", "job_id", "salary", "min_salary", "max_salary"]),
    (staff.departments_not_in_job, staff.DEPARTMENTS_NOT_IN_JOB_SQL, ["department_id", "department_name"]),
    (staff.paid_above_all_in_department, staff.PAID_ABOVE_ALL_IN_DEPARTMENT_SQL, ["employee_id", "salary"]),
    (staff.paid_above_any_in_department, staff.PAID_ABOVE_ANY_IN_DEPARTMENT_SQL, ["employee_id", "salary"]),
    (staff.commission_summary, staff.COMMISSION_SUMMARY_SQL, ["n_rows", "n_values", "total", "mean_value", "lowest", "highest"]),
    (staff.departments_at_headcount_extremes, staff.DEPARTMENTS_AT_HEADCOUNT_EXTREMES_SQL,
     ["department_id", "num_employees", "extreme"]),
    (staff.direct_reports, staff.DIRECT_REPORTS_SQL, ["manager_id", "num_reports"]),
    (staff.top_salaries_with_ties, staff.TOP_SALARIES_WITH_TIES_SQL, ["employee_id", "salary", "rank"]),
    (staff.monthly_pay, staff.MONTHLY_PAY_SQL, ["employee_id", "monthly"]),
    (staff.commission_or_zero, staff.COMMISSION_OR_ZERO_SQL, ["employee_id", "commission"]),
    (staff.employee_labels, staff.EMPLOYEE_LABELS_SQL, ["employee_id", "label"]),
    (staff.text_versus_number, staff.TEXT_VERSUS_NUMBER_SQL, ["job_id", "min_text", "text_greater", "number_greater"]),
    (staff_changes.current_employees, staff_changes.CURRENT_EMPLOYEES_SQL,
     ["employee_id", "job_id", "salary", "department_id", "last_change_id"]),
    (staff_changes.department_counters, staff_changes.DEPARTMENT_COUNTERS_SQL, ["department_id", "department_name", "num_employees"]),
    (staff_changes.admit_employee_changes, staff_changes.ADMIT_EMPLOYEE_CHANGES_SQL,
     ["change_id", "employee_id", "accepted", "error_code", "reason"]),
    (staff_changes.reload_staff_tables, staff_changes.RELOAD_STAFF_TABLES_SQL,
     ["table_name", "rows_in", "rows_published", "rows_quarantined"]),
    (grid.all_transfers, grid.ALL_TRANSFERS_SQL, ["numred_envia", "numred_recibe", "volumen"]),
    (grid.transfers_to_shorter_network, grid.TRANSFERS_TO_SHORTER_NETWORK_SQL,
     ["numred_envia", "numred_recibe", "volumen", "envia_longitud", "recibe_longitud"]),
    (grid.transfers_to_shorter_by_lookup, grid.TRANSFERS_TO_SHORTER_BY_LOOKUP_SQL, ["numred_envia", "numred_recibe", "volumen"]),
    (grid.network_roles, grid.NETWORK_ROLES_SQL, ["numred", "role"]),
    (grid.networks_by_station_number, grid.NETWORKS_BY_STATION_NUMBER_SQL, ["position", "numred"]),
    (grid.networks_above_station_number, grid.NETWORKS_ABOVE_STATION_NUMBER_SQL, ["numred", "enombre", "station_number"]),
    (grid.load_grid_tables, grid.LOAD_GRID_TABLES_SQL, ["table_name", "rows_in", "rows_published", "rows_quarantined"]),
    (catalogue.makes_and_cities_count, catalogue.MAKES_AND_CITIES_COUNT_SQL, ["num_makes", "num_cities"]),
    (sales.corrected_sales, sales.CORRECTED_SALES_SQL, ["venta_id", "num_versions", "first_importe", "current_importe"]),
    (sales.late_recorded_sales, sales.LATE_RECORDED_SALES_SQL, ["venta_id", "fecha", "registrado", "delay_days"]),
    (staff.small_departments, staff.SMALL_DEPARTMENTS_SQL, ["department_id", "department_name", "num_employees"]),
    (grid.stations_heading_two_way_networks, grid.STATIONS_HEADING_TWO_WAY_NETWORKS_SQL, ["enombre"]),
    (grid.isolated_networks_per_station, grid.ISOLATED_NETWORKS_PER_STATION_SQL, ["enombre", "num_isolated"]),
    (grid.transfers_to_least_supplied_station, grid.TRANSFERS_TO_LEAST_SUPPLIED_STATION_SQL,
     ["numred_envia", "numred_recibe", "volumen"]),
    (sales.buyers_sharing_dealers, sales.BUYERS_SHARING_DEALERS_SQL, ["dni"]),
    (stock.stock_turnover, stock.STOCK_TURNOVER_SQL, ["cifc", "codcoche", "units_sold", "cantidad"]),
    (staff_changes.employees_as_of_change, staff_changes.EMPLOYEES_AS_OF_CHANGE_SQL,
     ["employee_id", "job_id", "salary", "department_id", "last_change_id"]),
    (staff.reporting_lines, staff.REPORTING_LINES_SQL, ["employee_id", "manager_name", "top_id", "levels"]),
    (staff_changes.delete_departed_employees, staff_changes.DELETE_DEPARTED_EMPLOYEES_SQL,
     ["employee_id", "deleted", "reports", "departments_managed"]),
    (staff_changes.employee_history, staff_changes.EMPLOYEE_HISTORY_SQL,
     ["employee_id", "valid_from", "valid_to", "job_id", "salary", "department_id"]),
    (staff_changes.department_payroll_by_month, staff_changes.DEPARTMENT_PAYROLL_BY_MONTH_SQL,
     ["department_id", "month_start", "num_employees", "payroll"]),
    (sales.sales_page, sales.SALES_PAGE_SQL, ["venta_id", "color", "day"]),
    (stock.stock_range_buyers, stock.STOCK_RANGE_BUYERS_SQL, ["cifc", "dni", "stocked", "bought", "complete"]),
    (stock.sale_band_matches, stock.SALE_BAND_MATCHES_SQL, ["venta_id", "anio", "importe", "dealers"]),
    (stock.dealer_price_bands, stock.DEALER_PRICE_BANDS_SQL, ["venta_id", "cifc", "anio", "importe", "precio_min", "precio_max"]),
    (grid.network_reach, grid.NETWORK_REACH_SQL, ["numred", "transfers"]),
    (grid.net_energy_senders, grid.NET_ENERGY_SENDERS_SQL, ["numred", "enombre", "sent", "received"]),
    (banking.branch_customers, banking.BRANCH_CUSTOMERS_SQL, ["codsucursal", "dni", "accounts", "loans"]),
    (banking.branches_above_city, banking.BRANCHES_ABOVE_CITY_SQL, ["codsucursal", "nombre_sucursal", "activo", "above_all"]),
    (travel.insert_purchases, travel.INSERT_PURCHASES_SQL, ["linea", "accepted", "reason"]),
    (travel.purchase_detail_report, travel.PURCHASE_DETAIL_REPORT_SQL,
     ["linea", "dni", "codagencia", "codoferta", "coddescuento", "nombremayorista", "nombreagencia", "destino", "importedefinitivo", "nombre",
      "porcentaje"]),
    (travel.cheapest_open_offers, travel.CHEAPEST_OPEN_OFFERS_SQL, ["codoferta", "codagencia", "nombreagencia", "precio"]),
]

# Results that may legitimately be empty on a given copy of the tables.
MAY_BE_EMPTY = {"negative_stock", "dealers_without_sales", "buyers_below_lowest_dealer_mean", "sales_unknown_model"}


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql, columns):
    df = job(spark, base)
    assert_same(df, duck, sql, columns, nonempty=job.__name__ not in MAY_BE_EMPTY)


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql, columns):
    """The same comparison on the copy of the tables with nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    assert_same(job(spark, folder), duck_for(folder), sql, columns, nonempty=False)
