"""Declarations of the airline, inventory and blog tables."""

from __future__ import annotations

from tablewright.spec import Column, ForeignKey, TableSpec

#: The allowed booking statuses, matched exactly (case and blanks count).
BOOKING_STATUSES = ("Confirmed", "Cancelled", "Waitlisted")

AIRLINES = TableSpec(
    name="airlines",
    columns=(
        Column("airline_id", "bigint", identity="serial"),
        Column("airline_name", "string", required=True, length=100),
        Column("headquarters", "string", length=100),
    ),
    primary_key=("airline_id",),
)

AIRPORTS = TableSpec(
    name="airports",
    columns=(
        Column("airport_code", "string", length=3, fixed=True),
        Column("airport_name", "string", length=100),
        Column("city", "string", length=100),
        Column("country", "string", length=100),
    ),
    primary_key=("airport_code",),
)

FLIGHTS = TableSpec(
    name="flights",
    columns=(
        Column("flight_id", "bigint", identity="serial"),
        Column("flight_number", "string", required=True, length=10),
        Column("airline_id", "bigint", alias="airline"),
        Column("origin_airport", "string", length=3, fixed=True, alias="origin"),
        Column("destination_airport", "string", length=3, fixed=True, alias="destination"),
        Column("departure_time", "timestamp_ntz"),
        Column("arrival_time", "timestamp_ntz"),
        Column("base_price", "decimal(10,2)"),
    ),
    primary_key=("flight_id",),
    foreign_keys=(
        ForeignKey("airline_id", "airlines", "airline_id"),
        ForeignKey("origin_airport", "airports", "airport_code", trim=True),
        ForeignKey("destination_airport", "airports", "airport_code", trim=True),
    ),
)

PASSENGERS = TableSpec(
    name="passengers",
    columns=(
        Column("passenger_id", "bigint", identity="serial"),
        Column("first_name", "string", length=50),
        Column("last_name", "string", length=50),
        Column("email", "string", length=100),
    ),
    primary_key=("passenger_id",),
    unique=("email",),
)

BOOKINGS = TableSpec(
    name="bookings",
    columns=(
        Column("booking_id", "bigint", identity="serial"),
        Column("flight_id", "bigint", alias="flight"),
        Column("passenger_id", "bigint", alias="passenger"),
        Column("booking_date", "date"),
        Column("seat_number", "string", length=4, alias="seat"),
        Column("status", "string", length=20, allowed=BOOKING_STATUSES),
    ),
    primary_key=("booking_id",),
    foreign_keys=(
        ForeignKey("flight_id", "flights", "flight_id"),
        ForeignKey("passenger_id", "passengers", "passenger_id"),
    ),
)

BOOKING_REQUESTS = TableSpec(
    name="booking_requests",
    columns=(
        Column("request_id", "bigint"),
        Column("passenger_id", "bigint", alias="passenger"),
        Column("flight_id", "bigint", alias="flight"),
        Column("seat_number", "string", length=4, alias="seat"),
        Column("requested_at", "timestamp_ntz", required=True),
    ),
    primary_key=("request_id",),
    foreign_keys=(
        ForeignKey("flight_id", "flights", "flight_id"),
        ForeignKey("passenger_id", "passengers", "passenger_id"),
    ),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        Column("product_id", "bigint", identity="always"),
        Column("name", "string", required=True),
        Column("description", "string"),
        Column("price", "decimal(10,2)", required=True, minimum=0),
        Column("stock_quantity", "int", required=True, minimum=0, alias="stock"),
        Column("created_at", "timestamp", default="now"),
        Column("last_modified", "timestamp", default="now"),
    ),
    primary_key=("product_id",),
    audited=("name", "price"),
    last_modified="last_modified",
)

PRODUCTS_AUDIT = TableSpec(
    name="products_audit",
    columns=(
        Column("audit_id", "bigint", identity="always"),
        Column("product_id", "bigint", required=True),
        Column("change_type", "string", required=True),
        Column("old_name", "string"),
        Column("new_name", "string"),
        Column("old_price", "decimal(10,2)"),
        Column("new_price", "decimal(10,2)"),
        Column("change_timestamp", "timestamp", default="now"),
        Column("db_user", "string", default="user"),
    ),
    primary_key=("audit_id",),
)

USERS = TableSpec(
    name="users",
    columns=(
        Column("id", "bigint", identity="serial"),
        Column("username", "string", required=True, length=50),
        Column("created_at", "timestamp_ntz", default="now"),
    ),
    primary_key=("id",),
    unique=("username",),
)

POSTS = TableSpec(
    name="posts",
    columns=(
        Column("id", "bigint", identity="serial"),
        Column("user_id", "bigint", required=True, alias="user"),
        Column("title", "string", required=True, length=255),
        Column("body", "string"),
        Column("created_at", "timestamp_ntz", default="now"),
    ),
    primary_key=("id",),
    foreign_keys=(ForeignKey("user_id", "users", "id"),),
)

COMMENTS = TableSpec(
    name="comments",
    columns=(
        Column("id", "bigint", identity="serial"),
        Column("post_id", "bigint", required=True, alias="post"),
        Column("user_id", "bigint", required=True, alias="user"),
        Column("comment", "string", required=True),
        Column("created_at", "timestamp_ntz", default="now"),
    ),
    primary_key=("id",),
    foreign_keys=(ForeignKey("post_id", "posts", "id"), ForeignKey("user_id", "users", "id")),
)

#: Row-level change feed of products: one row per changed row and statement.
PRODUCT_CHANGE_COLUMNS = ("change_id", "stmt_seq", "op", "product_id", "old", "new",
                          "changed_at", "changed_by")

SPECS = {s.name: s for s in (AIRLINES, AIRPORTS, FLIGHTS, PASSENGERS, BOOKINGS, BOOKING_REQUESTS,
                             PRODUCTS, PRODUCTS_AUDIT, USERS, POSTS, COMMENTS)}

#: Tables whose source delivers exact copies of rows; copies share the first column.
REDELIVERED = ("bookings", "booking_requests", "product_changes", "comments")

#: The raw tables read from a data folder, with their key column.
RAW_KEYS = {
    "airlines": "airline_id", "airports": "airport_code", "flights": "flight_id",
    "passengers": "passenger_id", "bookings": "booking_id", "booking_requests": "request_id",
    "products": "product_id", "product_changes": "change_id", "users": "id", "posts": "id",
    "comments": "id",
}
