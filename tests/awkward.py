"""Edge-case data for a small test warehouse: nulls, duplicates, ties, hot keys, boundary times and malformed text.

All data is synthetic, including the corrupted records and phone numbers. Values are drawn from short lists so that
collisions are frequent.
"""

import csv
import io
import json
import math
import random
from datetime import datetime

REPORT_HEADER = (
    "STT No.,STTDate,Booking ID,Product,Commodity,Last Status,IsSPOD,Origin,Destination,Fwd Area Origin,Fwd Area Dest,"
    "Pcs,Total Amount,Tax-10%,Address 1"
).split(",")
COMPLAINT_HEADER = (
    "Ticket ID;From;To;Visibility;Category;STT Number;Group;Assigneed by;Priority;Type;Created by;Created by Compi;"
    "Created Date;Follow up by;Follow up by Compi;Follow up Date;Closed by;Closed Date;Modified by;Modified Date;"
    "History State;FRT;AVG;Sub Category;Channel;Status STT;Solved by;Solved Date;Escalation By;Escalation Date;Origin;"
    "Destination;BKD Date;Status Customer;Custom Status;Root Cause;1st Escalation OCT By;1st Escalation OCT Date;"
    "Last Escalation OCT By;Last Escalation OCT Date"
).split(";")
BRANCH_HEADER = (
    "NO.,CUSTOMER_BRANCH_CODE,BRANCH_NAME,MOTHER_ACCOUNT,CITY,SEGMENT,PIC_NAME,PIC_PHONE,PAYMENT_TERM,STATUS,NOTES"
).split(",")

WAYBILLS = [
    f"{series}{number:02d}"
    for series in ("09", "19", "55", "81", "88", "97")
    for number in range(12)
]
WAYBILLS += ["8800"] * 6 + [" 8801", "8801 ", "", "-"]
ORDERS = [
    f"{pad}{prefix}{n}"
    for pad in ("", " ", "    ")
    for prefix in ("B", "T", "TK", "AG", "AD", "xT")
    for n in (1, 2)
]
CITIES = ["AAA", "AAA", "BBB", "CCC", "DDD", "aaa", "BBB ", ""]
DELIVERY_AREAS = [
    "V, D, K",
    "V, D, K (P)",
    "V, D (PL), K(V)",
    "D, K",
    " D, K (V)",
    "D, K, (P)",
    "V,D,K",
    "W, D, K, X",
    "V",
    "",
]
PRODUCTS = ["ONEPACK", "JAGOPACK", "Jagopack", "LANDPACK", "INTERPACK", "onepack"]
STATUSES = ["BKD", "STI", "STI-DEST", "POD", "CARGO TRUCK", "CARGO PLANE"] * 3
STATUSES += [
    "DEL",
    "CODREJ",
    "CNX",
    "STT REMOVE",
    "SPOD",
    "RTS",
    "TRUCK",
    "STI DEST-SC",
    "sti_dest",
    "pod",
    "STI ",
    "",
]
CLIENTS = [f"C{number}" for number in range(14)] + ["c1", ""]
PHONES = [
    "081200000001",
    "81200000001",
    "6281200000001",
    "628081200000002",
    "62081200000003",
    "626281200000004",
]
PHONES += [
    "62281200000005",
    "281200000006",
    "0081200000007",
    "6-581200000008",
    "+6281200000001",
    "+62-812",
    "-",
    "",
]
PHONES += [
    "0811111100",
    "0833333300",
    "8" + "1" * 30,
    "62\n812345678",
    " 0812",
    "٠٨١٢",
    "n/a",
]
TEXTS = [
    "plain",
    "",
    " lead",
    "trail ",
    " ",
    "\ttab",
    "a,b;c",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "\\tx\\\\ny\\",
]
TEXTS += ["\\t after", "007", "café \U0001f4e6", "bad�byte", '"', "\n"]
NUMBERS = [
    "1",
    "01",
    " 20 ",
    "-1",
    "+3",
    "1.0",
    "2.5",
    "0.000001",
    "12,5",
    "N/A",
    "",
    "  ",
    "\t7",
    "9" * 19,
    "1e3",
]
NUMBERS += ["NaN", "Infinity", "1e999", "5d", "3000000000", "7\n"]
INVALID_TIMESTAMPS = [
    "",
    "2021-11-31 08:00:00",
    "0000-00-00 00:00:00",
    "2021-11-14T08:00:00",
    "2021-11-14 24:00:00",
]
INVALID_TIMESTAMPS += ["2021-11-4 8:00:00", " 2021-11-14 08:00:00", "2021-11-14"]

# The jobs' window boundaries, plus a timestamp that falls in a DST gap in some time zones.
BASE_TIMESTAMPS = [datetime(2021, 11, 14, 8)] * 6 + [
    datetime(2021, 11, day) for day in (1, 9, 12, 13, 14, 15, 16, 17)
]
BASE_TIMESTAMPS += [
    datetime(2021, 11, 15, 1, 30),
    datetime(2021, 11, 16, 1, 30),
    datetime(2021, 10, 17),
]
BASE_TIMESTAMPS += [datetime(2021, 10, 3, 2, 30)]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1,
    1,
    300,
    301,
    -300,
    1800,
    1801,
    3600,
    3601,
    8 * 3600,
    8 * 3600 + 1,
    86400,
]
LOAD_TIMES = [datetime(2021, 11, day, 1, 30) for day in (2, 9, 14, 15, 16)]
