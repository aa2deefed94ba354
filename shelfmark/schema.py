"""Warehouse and feed schemas, table names and the fact column order."""

from __future__ import annotations

from pyspark.sql import types as T

LOANS = "book_transactions"
DIGITAL_LINES = "digital_usage_lines"
BOOKINGS = "room_bookings"
FACT = "fact_library_usage"
DIM_DATE = "dim_date"
DIM_STUDENT = "dim_student"
DIM_ROOM = "dim_room"
DIM_DEPARTMENT = "dim_department"
DIM_RESOURCE = "dim_resource"
DIMENSIONS = (DIM_STUDENT, DIM_ROOM, DIM_DEPARTMENT, DIM_RESOURCE)

LOAN_SCHEMA = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("StudentID", T.StringType()),
        T.StructField("BookISBN", T.StringType()),
        T.StructField("CheckoutDate", T.StringType()),
        T.StructField("ReturnDate", T.StringType()),
        T.StructField("Department", T.StringType()),
        T.StructField("BookCategory", T.StringType()),
    ]
)

BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("BookingID", T.LongType()),
        T.StructField("RoomNumber", T.StringType()),
        T.StructField("BookingDate", T.StringType()),
        T.StructField("TimeSlot", T.StringType()),
        T.StructField("StudentID", T.StringType()),
        T.StructField("DurationHours", T.StringType()),
        T.StructField("Purpose", T.StringType()),
    ]
)

# What a bookings feed without these columns counts as saying; other absent columns are null.
BOOKING_DEFAULTS = {"RoomNumber": "R-UNKNOWN", "DurationHours": "1.0", "Purpose": "Study"}

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("student_key", T.LongType()),
        T.StructField("department_key", T.LongType()),
        T.StructField("resource_key", T.LongType()),
        T.StructField("room_key", T.StringType()),
        T.StructField("time_slot_key", T.LongType()),
        T.StructField("duration_minutes", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("purpose", T.StringType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("is_holiday", T.IntegerType()),
    ]
)
DATE_COLUMNS = tuple(f.name for f in DATE_SCHEMA.fields)

STUDENT_SCHEMA = T.StructType(
    [
        T.StructField("student_key", T.LongType()),
        T.StructField("student_id", T.StringType()),
        T.StructField("student_type", T.StringType()),
        T.StructField("enrollment_date", T.DateType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)
ROOM_SCHEMA = T.StructType(
    [
        T.StructField("room_key", T.StringType()),
        T.StructField("room_number", T.StringType()),
        T.StructField("room_description", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)
DEPARTMENT_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]
)
RESOURCE_SCHEMA = T.StructType(
    [
        T.StructField("resource_key", T.LongType()),
        T.StructField("resource_id", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("resource_category", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("publication_year", T.IntegerType()),
    ]
)

# Purpose texts the load writes for loans and digital usage; bookings keep their own.
BOOK_PURPOSE = "Book Transaction"
DIGITAL_PURPOSE = "Digital Usage"
