"""Generate a small warehouse dataset with mostly edge-case values and frequent ID collisions.

All names, values and corrupted files are synthetic test data.
"""

import json
import random
from datetime import date, datetime

from dimkit.model import OPEN_END_DATE
from tests.support import BOM

NBSP = "\N{NO-BREAK SPACE}"
EMOJI = "\N{HOUSE BUILDING}"
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "null",
    EMOJI,
    WIDE_A,
]
DELIVERY_DATES = [date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 20)]
DAYS = [
    *(
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 1, 31),
        date(2023, 2, 1),
        date(2023, 6, 15),
    ),
    *(
        date(2024, 2, 29),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 11, 5),
        date(2024, 12, 31),
    ),
]
SALE_DAYS = [
    *DAYS,
    date(2025, 1, 13),
    date(2025, 1, 20),
    date(2025, 2, 1),
    date(2025, 3, 9),
    date(1900, 1, 1),
]
BROKER_IDS = [
    *(f"B{n}" for n in range(8)),
    " B1",
    "B2 ",
    "b3",
    "\tB4",
    f"B5{NBSP}",
    "",
    "  ",
    EMOJI,
    WIDE_A,
]
PROPERTY_IDS = [
    *(f"P{n}" for n in range(24)),
    *["P0"] * 12,
    " P1",
    "p2",
    "",
    "  ",
    EMOJI,
    WIDE_A,
]
TRANSACTION_IDS = [*(f"T{n}" for n in range(400)), " T1", "t2", "", "  ", EMOJI, WIDE_A]
NAMES = [
    "Ana Orv",
    "ANA  ORV ",
    "Ana Orw",
    "Anna Orv",
    "\N{LATIN CAPITAL LETTER A WITH ACUTE}na Orv",
    "Bo",
    "B",
]
AMOUNTS = [
    *["100", "1,000", "1000", "1,050", "950", "2,500,000", "7,300,019"] * 3,
    "0",
    "999,999,999,999",
    ",5,",
]
BAD_AMOUNTS = [
    None,
    "",
    ",",
    "-5",
    "+5",
    " 5",
    "5\n",
    "5.0",
    "1e3",
    "1234567890123",
    "\N{ARABIC-INDIC DIGIT FIVE}",
]
BAD_DATES = [
    None,
    "",
    "31/02/2024",
    "29/02/2023",
    "1/2/2024",
    "01/13/2024",
    "01/02/2024\n",
    " 01/02/2024",
    "01/02/24",
]

CSV_BODIES = [
    "",
    "\n",
    BOM,
    "{0},{1},{2}",
    "{0},{1},{2}\n1,a,x\n1,a,x\n2,b\n3,c,y,surplus\n",
    "{0},{1},{2}\n7,1,200,x\n8,1,20,x\n9,12,345,678,x\n10,1,200,x,surplus\n",
    "{1},{0}\n1,200,11\n1234,567,12\n",
    "{0},{1}\n13,1,200\n",
    BOM + '"{2}","{0}",{1}\r\n"x, y",4,"say ""hi"""\r\n\r\n   \r\n"",,""""\r\n',
    "\n  \n{1},remark,{1},{0}\n first ,r,second,5\n{1},remark,{1},{0}\n\t\n,,,",
    "{0}\n6\ntrailing,\n" + '"' + 'long ""text"", ' * 3000 + '"\n',
]
JSON_BODIES = [
    *(
        "",
        " \n",
        "[]",
        "{}",
        "null",
        "7",
        '"text"',
        "[1]",
        "[null]",
        '["{}"]',
        "[[]]",
        '[{"city": "X"}, 3]',
    ),
    *(
        '[{"city": "X"}',
        '[{"city": "X"}] x',
        '{"city": "X"} {"city": "Y"}',
        '{"city": "X"}, {"city": "Y"}',
    ),
    *(
        '[{"city": "X"}]]',
        '[{"city": "X"}],[{"end": "0"}]]',
        "[{'city': 'X'}]",
        '[{"price": NaN}]',
        BOM + "[]",
    ),
    ' {"propertyId": "P1", "price": 5000000, "bedrooms": null, "area": {"type": "plot"}}\n',
    json.dumps(
        [
            {
                "propertyId": " P2",
                "type": f'a "b"\n{EMOJI}',
                "price": 10**30,
                "listedOn": "01-02-2025",
            },
            {"PropertyID": "P3", "city": ["X", 1], "bedrooms": True, "": "unnamed"},
            {"propertyId": "P4", "amenities": ["lift"], "is_current": "no"},
        ],
        indent=4,
    ),
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def sample_value(common, rare=(None,), rare_probability=0.15):
        return rng.choice(rare if rng.random() < rare_probability else common)

    def generate_date_string(separator):
        text = sample_value([f"{day:%d/%m/%Y}" for day in SALE_DAYS], BAD_DATES)
        return text and text.replace("/", separator)

    def generate_broker():
        return sample_value(NAMES, EDGE_CASE_STRINGS), sample_value(
            ["Elm & Co", " ELM  & co", "Oak", "Yew"], EDGE_CASE_STRINGS
        )

    def generate_listing():
        if rng.random() < 0.4:
            return (
                "B0",
                "Flat",
                sample_value(["2"]),
                "Ash",
                "1,000",
                sample_value(["15-06-2023"], ["01-01-2023", None]),
            )
        property_type = sample_value(["Flat", "Loft"])
        bedrooms = sample_value(["2", "3"], [None, "", "0", "07", "100", "3.0", "5+"])
        city = sample_value(["Ash", "Birch"], EDGE_CASE_STRINGS)
        return (
            sample_value(BROKER_IDS, [None, "B99", "b1 "]),
            property_type,
            bedrooms,
            city,
            sample_value(AMOUNTS, BAD_AMOUNTS),
            generate_date_string("-"),
        )

    def generate_sale():
        tax = sample_value(["5", "50", "52", "365000"], BAD_AMOUNTS)
        return (
            sample_value(PROPERTY_IDS, [None, "P98", "P99", " p3"]),
            sample_value(AMOUNTS, BAD_AMOUNTS),
            generate_date_string("/"),
            tax,
        )

    def generate_feed(num_rows, business_keys, generate_attributes):
        row_ids = rng.sample(range(-50, 10 * num_rows), num_rows)
        rows = [
            (
                row_id,
                sample_value(business_keys, rare_probability=0.05),
                *generate_attributes(),
                rng.choice(DELIVERY_DATES),
            )
            for row_id in row_ids
        ]
        return rows + rng.choices(rows, k=num_rows // 8)

    def generate_scd2_history(business_keys, generate_attributes):
        rows = []
        for business_key in business_keys:
            start_dates = sorted(rng.sample(DAYS, rng.randint(1, 5)))
            for start, end in zip(start_dates, [*start_dates[1:], OPEN_END_DATE]):
                current_flag = sample_value(
                    ["Y" if end == OPEN_END_DATE else "N"],
                    ["Y", "Y", "N", "y", " true\t", "1", "X", ""],
                )
                rows.append(
                    (
                        business_key,
                        *generate_attributes(),
                        start,
                        sample_value([end], [*DAYS, OPEN_END_DATE]),
                        current_flag,
                    )
                )
        return [
            (surrogate_key, *row)
            for surrogate_key, row in zip(rng.sample(range(1, 2**40), len(rows)), rows)
        ]

    def generate_fact(transaction_id):
        property_id, price, sale_date, tax = generate_sale()
        written_at = rng.choice(
            [
                datetime(2024, 5, 5, 3, 4, 5, 6),
                datetime(2025, 3, 1),
                datetime(2025, 3, 1, 0, 0, 1),
            ]
        )
        return (
            transaction_id,
            property_id,
            sample_value(BROKER_IDS, [None, "B99"]),
            sale_date,
            price,
            tax,
            written_at,
        )

    bodies = [
        *(
            ("broker", body.format("broker_id", "BROKER_NAME", "company_name"))
            for body in CSV_BODIES
        ),
        *(
            ("transaction", body.format("Transaction_ID", "saleprice", "Property_ID"))
            for body in CSV_BODIES
        ),
        *(("listing", body) for body in JSON_BODIES),
        ("../other feed", "a,b\n"),
    ]
    landed_files = [
        (
            index - 3,
            feed_name,
            sample_value(["same.csv"], ["../up", "", "_x"]),
            datetime(2025, 9, rng.choice([3, 3, 20])),
            body,
        )
        for index, (feed_name, body) in enumerate(bodies + rng.choices(bodies, k=20))
    ]
    return {
        "raw_brokers": generate_feed(70, [*BROKER_IDS[1:], "B50"], generate_broker),
        "raw_listings": generate_feed(160, [*PROPERTY_IDS, "P98"], generate_listing),
        "raw_transactions": generate_feed(
            500,
            [*TRANSACTION_IDS[200:], *["PENDING"] * 60, "T900", "T901"],
            generate_sale,
        ),
        "stored_dim_broker": generate_scd2_history(
            [*BROKER_IDS, "B0", "B0"], generate_broker
        ),
        "stored_dim_property": generate_scd2_history(PROPERTY_IDS, generate_listing),
        "stored_fact_sales": [
            generate_fact(transaction_id) for transaction_id in TRANSACTION_IDS
        ],
        "landed_files": landed_files,
    }
