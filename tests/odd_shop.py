"""A small retail dataset in which nearly every row is an edge case.

All customers, products and malformed lines are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, datetime

NAN, INF = float("nan"), float("inf")
MAX_INT = 2**31 - 1
BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2020-1-05",
    " 2020-01-05",
    "2020-01-05\n",
    "2020-01-05T00",
]


def at(
    month: int, day: int, hour: int = 12, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2025, month, day, hour, minute, second, tzinfo=UTC)


CUSTOMERS = [
    ("C1", "  ann o'neil-SMITH ", " Austin ", "tx", "2020-01-05"),
    ("C1", "  ann o'neil-SMITH ", " Austin ", "tx", "2020-01-05"),
    ("C2", 'Bob "B\\" Ray,\nJr.', None, " NC ", "2021-02-28"),
    ("C3", "   ", "", "   ", "0001-01-01"),
    ("C4", "élise ÖZ\tvon зима", "  ", None, "2024-02-29"),
    ("C5", "Abe First", "Reno", "NEVADA", "N/A"),
    ("C5", "Zed Second", "Reno", "NV", "2020-01-01"),
    ("C6", None, "Reno", "NV", "2020-01-01"),
    ("C6", "", "Reno", "NV", "2020-01-01"),
    ("C7", "", "Reno", "NV", "2020-01-01"),
    ("C7", "Named After All", "Reno", "new  york", "2020-01-01"),
    ("c1", "Lower Case Id", "Reno", "Nev", "9999-12-31"),
    (None, "No Id", "Reno", "NV", "2020-01-01"),
    (None, "No Id", "Reno", "NV", "2020-01-01"),
    ("", None, None, None, None),
    *(
        (f"D{number}", "Bad Date", "Reno", "NV", bad_date)
        for number, bad_date in enumerate(BAD_DATES)
    ),
    *(
        (f"T{number}", name, city, "OH", "2022-03-04")
        for number, (name, city) in enumerate(
            [
                ("Mia Roe", "Akron"),
                ("MIA ROE", "akron"),
                ("Mia Rowe", "Akron"),
                ("Mia Rowé", "Akron"),
                ("Mia Row🎁", "Akron"),
                ("Mia Reo", "Akron"),
                ("Mia Roe", "Dayton"),
                ("Mia Roe", "Unknown"),
                ("A", "Akron"),
                ("B", "Akron"),
                ("x" * 1500 + "y", "Akron"),
                ("x" * 1500 + "z", "Akron"),
            ]
        )
    ),
]

PRODUCTS = [
    ("P1", " hi-fi AMP ", "audio \t&  GADGETS\t", 1.005),
    ("P1", " hi-fi AMP ", "audio \t&  GADGETS\t", 1.005),
    ("P2", None, "Audio & Gadgets", 10.0),
    ("P3", "  ", None, 19.99),
    ("P4", "crêpe pan 🎁", "  ", 0.05),
    ("P5", "Twin", "Toys", NAN),
    ("P5", "Twin", "Toys", 7.5),
    ("P5", "Twin", "Toys", None),
    ("P6", "First Is Bad", "Toys", -1.0),
    ("P6", "First Is Bad", "Toys", 3.0),
    ("P7", "Endless", "Toys", INF),
    ("P8", "Not A Number", "Toys", NAN),
    ("P8", "Not A Number", "Toys", NAN),
    ("P9", "Free", "", 0.0),
    ("P10", "Never Sold", "", 4.0),
    ("P11", "Only Given Away", "Gifts", 12.0),
    ("P12", "Fine Grained", "Toys", 0.1234567),
    (None, "No Id", "Toys", 1.0),
    ("", "No Id", "Toys", None),
]

ORDERS = [
    ("O01", "C1", "P11", 1, 1.0, "2021-08-31"),
    ("O02", "C1", "P1", 1, None, "2021-09-01"),
    ("O02", "C1", "P1", 1, None, "2021-09-01"),
    ("O03", "C2", "P4", 1, 0.5, "2023-01-01"),
    ("O04", "C2", "P3", 3, NAN, "2023-01-01"),
    ("O04", "C2", "P3", 3, NAN, "2023-01-01"),
    ("O04", "C2", "P3", 3, None, "2023-01-01"),
    ("O05", "C3", "P2", MAX_INT, 0.125, "2023-12-31"),
    ("O06", "C4", "P2", MAX_INT, 0.0, "2024-01-01"),
    ("O07", "C5", "P5", 2, 0.1, "2024-02-29"),
    ("O08", "nobody", "P12", 7, 0.333333, "2024-12-30"),
    ("O09", "C1 ", "P2", 1, 0.0, "2024-12-30"),
    ("O10", "C7", "P6", 1, 0.0, "2024-06-01"),
    ("O11", "C7", "p1", 1, 0.0, "2019-06-01"),
    ("O12", "C7", "P1", 0, 0.0, "2024-06-01"),
    ("O12", "C7", "P1", 5, 0.0, "2024-06-01"),
    ("O13", "C7", "P1", None, 1.01, "13/32/2022"),
    ("O14", "C7", "P1", 1, -0.01, "2024-06-01"),
    ("O15", "C7", "P1", 1, INF, "2024-06-01"),
    ("O16", "C7", "P1", 1, 0.0, "2024-06-31"),
    ("O17", "", "P1", 1, 0.0, "2024-06-01"),
    ("O17", None, "P1", 1, 0.0, "2024-06-01"),
    ("O18", "C7", None, 1, 0.0, "2024-06-01"),
    ("O19", "", "P1", 1, 0.0, "2024-11-01"),
    ("O19", "C4", "P1", 3, 0.0, "2024-11-01"),
    (None, "C1", "P1", 1, 0.0, "2024-06-01"),
    (None, "C1", "P1", 1, 0.0, "2024-06-01"),
    ("", None, None, None, None, None),
    *((f"T{number:02}", "C1", "P2", 1, 0.0, "2024-03-10") for number in range(25)),
    *(
        (f"B{customer}{product}{day}", customer, product, 1, 0.0, f"2024-05-0{day}")
        for customer in ("C1", "C2", "stranger")
        for product in ("P1", "P3", "P5")
        for day in (1, 2)
    ),
]

LIVE_ORDERS = [
    ("L1", "C1", "P2", 2, None, "2025-01-10", at(1, 10)),
    ("L2", "C1", "P2", 1, NAN, "2024-03-10", at(1, 15)),
    ("L3", "C1", "P2", 1, 0.5, "2025-01-20", at(1, 20)),
    ("L4", "C2", "P2", 1, 0.0, "2025-01-31", at(1, 31, 23, 59, 59)),
    ("L5", "nobody", "P1", 1, 0.0, "2025-01-31", at(2, 1, 0)),
    ("L6", "C9", "P20", 4, 0.25, "2025-02-01", at(2, 1, 0, 30)),
    ("L7", "C9", "P20", 4, 0.25, "2025-03-01", at(3, 2)),
    ("L8", "C4", "P11", 1, 1.0, "2025-03-02", at(3, 2)),
    ("L9", "", "P1", 0, 0.0, "pending", at(3, 2)),
    ("L9", "", "P1", 0, 0.0, "pending", at(3, 2)),
    ("", "C1", "P1", 1, 0.0, "2025-03-02", at(3, 2)),
    ("O03", "C2", "P4", 1, 0.5, "2023-01-01", at(3, 3)),
    ("O10", "C7", "P2", 1, 0.0, "2024-06-01", at(3, 3)),
    ("O12", "C7", "P2", 1, 0.0, "2024-06-01", at(3, 3)),
    ("L1", "C1", "P2", 2, None, "2025-01-10", at(1, 10)),
]

_NULL_ORDER_FIELDS = (None,) * 5
ORDER_CHANGES = [
    (9, at(1, 5), "delete", "O01", *_NULL_ORDER_FIELDS),
    (2, at(1, 6), "upsert", "O03", "C2", "P4", 1, 0.5, "2023-01-01"),
    (3, at(2, 1, 0), "upsert", "O07", "C5", "P5", 2, 0.1, "2025-01-15"),
    (3, at(2, 1, 0), "upsert", "O07", "C5", "P5", 2, 0.1, "2025-01-15"),
    (5, at(2, 9), "upsert", "O08", "C1", "P12", 7, 0.333333, "2024-12-30"),
    (4, at(2, 9), "delete", "O08", *_NULL_ORDER_FIELDS),
    (6, at(3, 1), "delete", "N1", *_NULL_ORDER_FIELDS),
    (7, at(1, 2), "upsert", "N1", "C1", "P2", 1, 0.0, "2025-01-02"),
    (8, at(3, 5), "upsert", "O06", "C4", "P2", -1, 0.0, "2024-01-01"),
    (8, at(3, 5), "upsert", "O06", "C4", "P2", -1, 0.0, "2024-01-01"),
    (1, at(3, 6), "insert", "O10", "C7", "P3", 1, None, "2024-06-01"),
    (10, at(3, 7), "upsert", "O19", "C4", "P404", 3, 0.0, "2024-11-01"),
    (11, at(3, 8), "delete", "never there", *_NULL_ORDER_FIELDS),
    (12, at(3, 9), "delete", "", *_NULL_ORDER_FIELDS),
]

_NULL_CUSTOMER_FIELDS = (None,) * 4
CUSTOMER_CHANGES = [
    (1, at(1, 2), "upsert", "C1", "ANN O'NEIL-SMITH", "Austin", "Texas", "2020-01-05"),
    (2, at(1, 3), "upsert", "C1", "Ann Smith", None, "", "2020-01-05"),
    (3, at(1, 4), "delete", "C1", *_NULL_CUSTOMER_FIELDS),
    (4, at(1, 5), "delete", "C1", *_NULL_CUSTOMER_FIELDS),
    (5, at(1, 6), "upsert", "C1", "Ann Smith", None, None, "2020-01-05"),
    (6, at(1, 7), "delete", "C7", *_NULL_CUSTOMER_FIELDS),
    (7, at(1, 7), "upsert", "C7", "Named After All", "Reno", "new  york", "2020-01-01"),
    (8, at(1, 8), "upsert", "C2", None, "Reno", "NV", "2020-01-01"),
    (9, at(1, 9), "delete", "C9", *_NULL_CUSTOMER_FIELDS),
    (10, at(2, 9), "upsert", "C9", "New Comer", "Reno", "nv", "2025-02-09"),
    (10, at(2, 9), "upsert", "C9", "New Comer", "Reno", "nv", "2025-02-09"),
    (11, at(3, 1), "upsert", "C10", "Gone At Once", "Reno", "NV", "2025-03-01"),
    (12, at(3, 1), "delete", "C10", *_NULL_CUSTOMER_FIELDS),
    (13, at(3, 2), "delete", "C3", *_NULL_CUSTOMER_FIELDS),
]

PRODUCT_CHANGES = [
    (2, at(1, 15), "upsert", "P2", "Amp", None, 12.0),
    (1, at(1, 15), "upsert", "P2", "Amp", "Toys", 11.0),
    (3, at(1, 18), "delete", "P2", None, None, None),
    (4, at(1, 25), "upsert", "P2", "Amp", "Toys", 13.005),
    (5, at(1, 26), "upsert", "P2", "Amp", "Toys", 0.0),
    (6, at(2, 15), "upsert", "P20", None, "toys", 2.0),
    (6, at(2, 15), "upsert", "P20", None, "toys", 2.0),
    (7, at(3, 30), "delete", "P1", None, None, None),
]

SAVED_SLICERS = [
    (1, None, None, None, None, None),
    (2, "empty lists", [], [], [], []),
    (3, "repeats", [2024, 2024, None], [3, 3, 5, 13], None, None),
    (4, "only nulls", None, None, [None], None),
    (5, "null category", None, None, None, [None]),
    (
        6,
        "blank values",
        None,
        None,
        ["", "Unknown", "Nc", "Nc"],
        ["", "Audio & Gadgets", None],
    ),
    (7, "wrong case", None, None, ["TEXAS"], None),
    (8, "giveaways", [2021], [8], None, None),
    (9, "null month", None, [None], None, ["Toys"]),
]

CSV_FILES = {
    ("orders", "orders_1.csv"): [
        chr(0xFEFF)
        + '"order_id","customer_id",product_id,quantity,discount,order_date',
        "O1,C1,P1,2,0.1,2024-01-01",
        '"O2","C1","P1","+3","0.50","2024-02-01"',
        'O3,"C,""2""",P1, 4.9 , 0 ,2024-02-01',
        "O4,C1,P1,-0.9,1e-1,2024-02-01",
        "O5,C1,P1,2147483648,.5,2024-02-01",
        "O6,C1,P1,-2147483648,NaN,2024-02-01",
        "O7,C1,P1,3 pcs,5.,2024-02-01",
        "O8,C1,P1,٣, ,2024-02-01",
        "O9,C2,P2,000000000000000000000000000000000000000001,n/a,2024-02-01,surplus",
        "O10,C1,P1",
        'O11,"C1,P1,1,0,2024-02-01',
        'O12,C"1,P1,1,0,2024-02-01',
        'O13,"C1" ,P1,1,0,2024-02-01',
        'O14,"C1\\",P1,1,,2024-02-01',
        '"","""",,,"",',
        "#O15,C1,P1,1,0,2024-03-01",
        "O16;C1;P1;1;0;2024-02-01",
        "",
        "   ",
        "order_id,customer_id,product_id,quantity,discount,order_date",
    ],
    ("orders", "orders_2.csv"): [
        "order_id,customer_id,product_id,quantity,discount,order_date,,spare",
        "9223372036854775807,9223372036854775808,P1,1,0,2024-02-29",
        "1,2,P1,-7,0.5,2024-03-01",
    ],
    ("customers", "customers_1.csv"): [
        "customer_id,customer_name,city,state,registration_date",
        'C1,"Roe, Mía ""M"" ケ", Reno ,nv,2020-01-01',
        'C2,"' + 'long, ""name"" ' * 2000 + '",,NV,2020-01-01,',
        "\t",
    ],
    ("customers", "customers_2.csv"): [
        'customer_id,"broken header',
        "C3,Al,Reno,NV,2020-01-01",
    ],
    ("products", "products_1.csv"): [
        "product_id,product_name,category,price",
        "P1,Amp,toys,-0.5",
        "P1,Aa,toys,19.995",
        'P2,"12"" Pan",, 7 ',
        "P3,Pot,Toys,$3",
    ],
    ("products", "products_2.csv"): ["", "P4,Headless,Toys,1"],
}

FEED_LINES = [
    (file_no * 100 + line_no, feed, file_name, line_no, text)
    for file_no, ((feed, file_name), lines) in enumerate(CSV_FILES.items())
    for line_no, text in enumerate(lines, start=1)
]

TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_orders": ORDERS,
    "live_orders": LIVE_ORDERS,
    "order_changes": ORDER_CHANGES,
    "customer_changes": CUSTOMER_CHANGES,
    "product_changes": PRODUCT_CHANGES,
    "saved_slicers": SAVED_SLICERS,
    "feed_lines": FEED_LINES,
}
