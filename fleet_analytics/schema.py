"""Declared schemas of the hire database.

Two views of every table are declared here:

* the *raw* schema, the shape in which loads receive a table (ISO date text,
  money as ``decimal(12,2)``, ids as ``bigint``).  Tables are always read with
  this schema, never inferred.
* the *target* column spec: the type each column must fit once loaded.  Text
  keeps ``string`` but carries its declared width, money narrows to the
  target decimal, and date text becomes ``date``.

The keys, references and value checks that the audits enforce are declared
here as plain data too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
RAW_MONEY = T.DecimalType(12, 2)
STAMP = T.TimestampType()


@dataclass(frozen=True)
class Column:
    """One column: its raw type and the target it must fit.

    ``kind`` is one of ``id``, ``text``, ``money``, ``date``, ``stamp`` or
    ``number``.  ``width`` is the declared character width of text;
    ``precision`` and ``scale`` describe the target decimal of money.
    """

    name: str
    kind: str
    width: int | None = None
    precision: int | None = None
    scale: int | None = None

    @property
    def raw_type(self) -> T.DataType:
        return {
            "id": ID,
            "text": TEXT,
            "money": RAW_MONEY,
            "date": TEXT,
            "stamp": STAMP,
            "number": T.DecimalType(self.precision or 10, self.scale or 0),
        }[self.kind]

    @property
    def target_type(self) -> T.DataType:
        if self.kind in ("money", "number"):
            return T.DecimalType(self.precision, self.scale)
        if self.kind == "date":
            return T.DateType()
        return self.raw_type


def _id(name: str) -> Column:
    return Column(name, "id")


def _text(name: str, width: int | None = None) -> Column:
    return Column(name, "text", width=width)


def _money(name: str, precision: int = 10, scale: int = 2) -> Column:
    return Column(name, "money", precision=precision, scale=scale)


def _date(name: str) -> Column:
    return Column(name, "date")


def _stamp(name: str) -> Column:
    return Column(name, "stamp")


# Column order is the declared order of each table.  The misspelt names
# (availabilty_id, maintanace_type, maintanace_date) are the established
# column names of the data and are kept so existing files load.
TABLES: dict[str, tuple[Column, ...]] = {
    "vehicle": (
        _id("vehicle_id"),
        _text("vehicle_colour", 10),
        _text("vehicle_type", 15),
        _id("availabilty_id"),
        _money("vehicle_mileage"),
        _money("vehicle_rental_price"),
        _id("maintenance_id"),
        _text("vehicle_make", 15),
    ),
    "address": (
        _id("address_id"),
        _text("street_name", 20),
        _text("city", 20),
        _text("province", 20),
        _text("postal_code", 4),
    ),
    "branch": (
        _id("branch_id"),
        _id("address_id"),
        _text("branch_phone", 10),
        _text("branch_email", 50),
        _id("manager_id"),
        _text("branch_name", 20),
    ),
    "employee": (
        _id("employee_id"),
        _text("employee_name", 20),
        _text("employee_surname", 20),
        _text("employee_phone", 10),
        _text("employee_email", 50),
        _text("employee_position", 15),
        _id("branch_id"),
    ),
    "rental_customer": (
        _id("customer_id"),
        _text("customer_name", 20),
        _text("customer_surname", 20),
        _text("customer_phone", 10),
        _text("customer_email", 50),
        _id("address_id"),
        _date("customer_date_of_birth"),
        Column("customer_age", "number", precision=5, scale=0),
        _id("agent_id"),
    ),
    "card": (
        _text("card_number", 16),
        _date("expiration_date"),
    ),
    "banking_information": (
        _id("customer_id"),
        _text("bank_name", 20),
        _text("card_number", 16),
        _text("account_number", 10),
        _text("account_type", 10),
    ),
    "vehicle_availability": (
        _id("availability_id"),
        _id("vehicle_id"),
        _text("vehicle_condition", 10),
        _text("vehicle_availability", 15),
    ),
    "vehicle_maintenance": (
        _id("maintenance_id"),
        _id("vehicle_id"),
        _text("maintanace_type", 15),
        _id("mechanic_id"),
        _date("maintanace_date"),
    ),
    "rental_transaction": (
        _id("rental_id"),
        _id("customer_id"),
        _id("vehicle_id"),
        _id("agent_id"),
        _date("rental_start_date"),
        _date("rental_end_date"),
        _money("rental_cost"),
        _money("late_fee_rate", 5, 2),
        _text("rental_status", 15),
        _stamp("recorded_at"),
    ),
    "rental_booking": (
        _id("rental_id"),
        _id("batch_id"),
        _id("customer_id"),
        _id("vehicle_id"),
        _id("agent_id"),
        _date("rental_start_date"),
        _date("rental_end_date"),
        _money("rental_cost"),
        _stamp("recorded_at"),
    ),
    "staff_transfer": (
        _id("employee_id"),
        _id("branch_id"),
        _stamp("requested_at"),
    ),
}

# The ten tables of the hire database proper.  rental_booking and
# staff_transfer are inputs that feed them.
DATABASE_TABLES = (
    "vehicle",
    "address",
    "branch",
    "employee",
    "rental_customer",
    "rental_transaction",
    "vehicle_maintenance",
    "vehicle_availability",
    "card",
    "banking_information",
)


def raw_schema(table: str) -> T.StructType:
    """The schema a raw table is read with."""
    return T.StructType([T.StructField(c.name, c.raw_type, True) for c in TABLES[table]])


def column(table: str, name: str) -> Column:
    for c in TABLES[table]:
        if c.name == name:
            return c
    raise KeyError(f"{table}.{name}")


# Defaults the rental table applies when an insert omits the column.
DEFAULT_LATE_FEE_RATE = "100.00"
DEFAULT_RENTAL_STATUS = "Rented"

# Primary keys.  rental_transaction is keyed on its current rows.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "vehicle": ("vehicle_id",),
    "address": ("address_id",),
    "branch": ("branch_id",),
    "employee": ("employee_id",),
    "rental_customer": ("customer_id",),
    "rental_transaction": ("rental_id",),
    "vehicle_maintenance": ("maintenance_id", "vehicle_id"),
    "vehicle_availability": ("availability_id", "vehicle_id"),
    "card": ("card_number",),
    "banking_information": ("customer_id",),
}

# Columns declared unique on their own, besides the primary keys.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("vehicle_maintenance", "maintenance_id"),
    ("vehicle_availability", "vehicle_id"),
    ("vehicle_availability", "availability_id"),
)

# The one required non-key column.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (("rental_customer", "customer_date_of_birth"),)


@dataclass(frozen=True)
class Reference:
    """A declared reference from a child column to a parent key.

    ``on_delete`` is ``set_null`` (the reference is cleared when the parent
    goes) or ``restrict`` (the parent cannot go while children name it).
    """

    child: str
    column: str
    parent: str
    key: str
    on_delete: str


REFERENCES: tuple[Reference, ...] = (
    Reference("branch", "address_id", "address", "address_id", "set_null"),
    Reference("branch", "manager_id", "employee", "employee_id", "set_null"),
    Reference("employee", "branch_id", "branch", "branch_id", "set_null"),
    Reference("rental_customer", "address_id", "address", "address_id", "set_null"),
    Reference("rental_customer", "agent_id", "employee", "employee_id", "set_null"),
    Reference("rental_transaction", "customer_id", "rental_customer", "customer_id", "set_null"),
    Reference("rental_transaction", "vehicle_id", "vehicle", "vehicle_id", "set_null"),
    Reference("rental_transaction", "agent_id", "employee", "employee_id", "set_null"),
    Reference("vehicle_maintenance", "vehicle_id", "vehicle", "vehicle_id", "restrict"),
    Reference("vehicle_maintenance", "mechanic_id", "employee", "employee_id", "set_null"),
    Reference("vehicle_availability", "vehicle_id", "vehicle", "vehicle_id", "restrict"),
    Reference("banking_information", "card_number", "card", "card_number", "restrict"),
    Reference("vehicle", "availabilty_id", "vehicle_availability", "availability_id", "set_null"),
    Reference("vehicle", "maintenance_id", "vehicle_maintenance", "maintenance_id", "set_null"),
)

# Value checks: these columns must not be negative (zero and NULL pass).
NON_NEGATIVE: tuple[tuple[str, str, str], ...] = (
    ("vehicle", "vehicle_rental_price", "vehicle_id"),
    ("rental_transaction", "rental_cost", "rental_id"),
)

# Free-text category columns whose spellings vary in case and accents.
CATEGORY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("rental_transaction", "rental_status"),
    ("vehicle", "vehicle_type"),
    ("vehicle", "vehicle_colour"),
    ("vehicle_availability", "vehicle_condition"),
    ("vehicle_availability", "vehicle_availability"),
    ("employee", "employee_position"),
    ("vehicle_maintenance", "maintanace_type"),
)
