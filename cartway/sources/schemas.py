"""Declared schemas of the input tables, including each column's header in the CSV extracts."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
DECIMAL = DecimalType(18, 4)

INDEX_HEADER = ""


def column(name: str, data_type: DataType, header: str | None = None) -> StructField:
    """Build a nullable field; ``header`` is its CSV header, if different from ``name``."""
    return StructField(
        name, data_type, metadata={} if header is None else {"header": header}
    )


def header_of(field: StructField) -> str:
    """Return the field's CSV header, defaulting to the field name."""
    return field.metadata.get("header", field.name)


INVOICE_LINES = StructType(
    [
        column("row_id", LONG, INDEX_HEADER),
        column("invoice_number", TEXT, "InvoiceNumber"),
        column("invoice_date", DATE, "InvoiceDate"),
        column("customer_code", TEXT, "CustomerCode"),
        column("product_code", LONG, "ProductCode"),
        column("base_qty", DECIMAL, "BaseQty"),
        column("net_amount", DECIMAL, "NetAmount"),
        column("disc_amount", DECIMAL, "DiscAmount"),
        column("unit_price", DECIMAL, "UnitPrice"),
        column("product_name", TEXT, "ProductNameTH"),
        column("category", TEXT, "GroupNameLevel1"),
        column("subcategory", TEXT, "GroupNameLevel2"),
    ]
)

OUTLETS = StructType(
    [
        column("row_id", LONG, INDEX_HEADER),
        column("dc_code", TEXT),
        column("dc_name", TEXT),
        column("region_name", TEXT, "regionname"),
        column("customer_code", TEXT, "customercode"),
        column("customer_name", TEXT, "customername"),
        column("customer_type", TEXT, "customertype"),
        column("district_local", TEXT, "districtname"),
        column("province_local", TEXT, "provincename"),
        column("salesman_code", TEXT, "salesmancode"),
        column("latitude", DOUBLE),
        column("longitude", DOUBLE),
        column("province", TEXT, "ProvinceNameEng"),
        column("province_id", LONG, "ProvinceID"),
        column("district", TEXT, "DistrictNameEng"),
        column("district_id", LONG, "DistrictID"),
    ]
)

ROUTE_OUTLETS = StructType(
    [
        column("row_id", LONG, INDEX_HEADER),
        column("customer_code", TEXT, "CustomerCode"),
        column("salesman_code", TEXT, "SalesmanCode"),
        column("latitude", DOUBLE, "Latitude"),
        column("longitude", DOUBLE, "Longitude"),
    ]
)

VISIT_PLAN = StructType(
    [
        column("row_id", LONG, INDEX_HEADER),
        column("company_code", TEXT, "CompanyCode"),
        column("dc_code", TEXT, "DC_Code"),
        column("salesman_code", TEXT, "SalesmanCode"),
        column("customer_code", TEXT, "CustomerCode"),
        column("plan_date", DATE, "DatePlan"),
        column("seq_no", LONG, "SeqNo"),
        column("in_plan", LONG, "Plan"),
        column("call_plan", LONG, "CallPlan"),
        column("visit_call", LONG, "VisitCall"),
        # These two headers are misspelled in the source files.
        column("out_of_plan", LONG, "Outofpaln"),
        column("call_out_of_plan", LONG, "CallOutofpaln"),
        column("new_customer", LONG, "NewCustomer"),
        column("call_new_customer", LONG, "CallNewCustomer"),
        column("effective_call", LONG, "EffectiveCall"),
        column("visit_minutes", LONG, "VISI_MINUTE"),
        column("period_time", LONG, "PeriodTime"),
        column("belongs_to", TEXT, "BeLongto"),
    ]
)

DELIVERED_RECORDS = StructType(
    [
        column("record_id", LONG),
        column("file_name", TEXT),
        column("header_line", TEXT),
        column("record_text", TEXT),
    ]
)

MEMBER_LISTS = StructType(
    [column("entry_no", LONG), column("list_name", TEXT), column("member_name", TEXT)]
)

MARK_SELECTIONS = StructType(
    [
        column("selection_name", TEXT),
        column("category", TEXT),
        column("sale_year", INT),
        column("sale_month", INT),
    ]
)

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "outlets": OUTLETS,
    "route_outlets": ROUTE_OUTLETS,
    "visit_plan": VISIT_PLAN,
    "invoice_csv": DELIVERED_RECORDS,
    "outlet_csv": DELIVERED_RECORDS,
    "visit_csv": DELIVERED_RECORDS,
    "member_lists": MEMBER_LISTS,
    "mark_selections": MARK_SELECTIONS,
}
