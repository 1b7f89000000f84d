"""Edge-case rows for every export. All people, card numbers and malformed text are synthetic."""

from datetime import datetime

from tests.support import make_records

LATE_RECEIVED_AT = datetime(2023, 7, 1)
CARD_NUMBER = "9999000011112222"

EDGE_CASE_ROWS = {
    "product_list": make_records(
        "product_id product_name product_type price",
        ("PRODUCT90001", "\xa0first saw\t", "toolss", 9.0),
        ("product-90 001", " second saw", "toolss", 1.015),
        ("PRODUCT90002", "gone lamp", "tools", 2.0),
        ("PRODUCT90002", "gone lamp", "Others", 2.0),
        ("PRODUCT90003", "priceless vase", None, None),
        ("PRODUCT90004", "dear vase", " home  AND\tgarden ", 1e8),
        ("PRODUCT90005", "🛒" * 100, "", -0.125),
        ("PRODUCT90006", "x" * 101, "TECHNOLOGY", float("inf")),
        ("PRODUCT90007", None, "technology", float("nan")),
        ("PRODUCT1234567", "long id", "others ", 0.0),
        ("", "short id", "JEWELRY", 3.0),
        (None, "no id", "cosmetic", 4.0),
    ),
    "campaign_data": make_records(
        "campaign_id campaign_name campaign_description discount",
        (
            "CAMPAIGN90001",
            "may i SAY i'm in_i é i",
            '"Quoted," she said\nand left',
            "-12.5pct",
        ),
        ("CAMPAIGN90001", "MAY I SAY I'M IN_I É I", "", "1.2.3%"),
        ("CAMPAIGN90002", "may i SAY i'm in_i é i", "repeat", "5%"),
        ("CAMPAIGN00000", "takes the placeholder id", None, "none"),
        ("campaign9", "", "x", "."),
        (None, None, None, None),
        ("CAMPAIGN90003", None, "second nameless", "7"),
    ),
    "merchant_data": make_records(
        "merchant_id name creation_date street country contact_number",
        (
            "MERCHANT90001",
            "Odd & <Co>",
            "2021-03-14 02:30:00",
            " 3rd\xa0o'neil  RD",
            "Viet Nam",
            "1",
        ),
        ("MERCHANT90001", "Second Name", "2021-01-01", "x", "x", "x"),
        ("M90001", "Second Name", "1/2/1969", "", "United Kingdom", "1 (202) 555-0143"),
        ("MERCHANT90002", "Odd & <Co>", "2021-01-01", "x", "x", "x"),
        (
            "merchant-3",
            "",
            "2021-02-30",
            None,
            "Korea, Republic of (South\n)",
            "22025550143",
        ),
        (
            "MERCHANT1234567",
            "Long Id",
            "2021-01-01\n",
            "y" * 256,
            "Théof, the Stateé",
            "",
        ),
        (None, None, None, None, None, None),
    ),
    "staff_data": make_records(
        "staff_id name job_level creation_date city country",
        (
            "STAFF9000001",
            ' "Tab"\t<b>&amp;\r\n',
            "sENIOR\x85 level II",
            "2020/1/2",
            "",
            "Ã\x85land Islands",
        ),
        (
            "STAFF9000002",
            "Tied One",
            " ",
            "2020/1/2",
            " x ",
            "Lao People's Democratic Republic",
        ),
        ("STAFF-42", "Tied Two", "z" * 21, "2020-01-02T00:00:00", "NA", ""),
        (None, None, None, "pending", None, None),
    ),
    "user_exports": [
        *make_records(
            "user_id name birthdate city street user_type device_address",
            (
                "USER900001",
                " mary-jane o'neil jr. ",
                "1960-01-01",
                "Oddton",
                "1 a st",
                "basic",
                "aa",
            ),
            (
                "user-900001",
                "Later Name",
                "1960-01-01",
                "Oddton",
                "1 a st",
                "basic",
                "bb",
            ),
            ("900001", "Later Name", "1960-01-01", "Oddton", None, "plus", ""),
            ("U900001", "Later Name", "1960-01-01", "Oddton", "1 a st", "basic", None),
            (
                "USER900002",
                "Mary-Jané O'Neal Jr.",
                "1/1/1960",
                "Oddton",
                'a,"b"\r\nc',
                None,
                "bb",
            ),
            ("USER900003", None, "4 Jul 1776", "NA", "", "Unknown", ""),
            ("USER900004", "", "1960-01-01 23:59:59", "Oddton", "\\", "t" * 21, None),
            ("USER900005", "ab", "1960/1/1", "Oddton", None, None, None),
            ("", "Empty Id", None, None, None, None, None),
            (None, "No Id", "", None, None, None, "aa"),
            export_name="user_data",
        ),
        *make_records(
            "user_id name credit_card_number issuing_bank",
            ("USER900001", "Another Spelling", CARD_NUMBER, "bänk"),
            ("USER900003", None, "9999 0000 1111 2222", None),
            ("USER900004", "", "none", ""),
            ("USER900005", "ab", None, None),
            (None, "No Id", "none", "x"),
            export_name="user_credit_card",
        ),
        *make_records(
            "user_id name job_title job_level",
            ("USER900003", None, "007", None),
            ("USER900006", "Only A Job", None, "N/A"),
            export_name="user_job",
        ),
    ],
    "order_data": [
        *make_records(
            "order_id user_id estimated_arrival transaction_date",
            ("odd-1", "USER900001", "5days", "2021-03-04"),
            ("odd-1", "USER900001", "5days", "2021-03-04"),
            ("odd-1", "\xa0user900001\t", "5.0 days", "3/4/2021"),
            ("odd-2", "USER900003", None, "pending"),
            ("odd-3", "USER999999", "-2days", "2021-03-14 02:30:00"),
            ("odd-4", "USER900002", "99999999999days", "2031-01-01"),
            ("odd-5", "USER900002", "1day", "2019-12-25 24:00:00"),
            ("", "USER900002", "3-5 days", "2019/12/30"),
            ("odd-6", "GUEST", "1days", "2021-03-04"),
            ("odd-6", "USER1234", "1days", "2021-03-04"),
            ("odd-6", None, "1days", "2021-03-04"),
            ("odd-6", "USER900001", "1days", None),
            (None, None, None, None),
            (None, None, None, None),
            file_no=900,
        ),
        *make_records(
            "order_id user_id estimated_arrival transaction_date",
            ("odd-1", "USER900001", "5days", "2021-03-04"),
            ("odd-1", "USER900002", None, "2021-04-05"),
            file_no=901,
            received_at=LATE_RECEIVED_AT,
        ),
        {"file_no": 902},
    ],
    "line_item_products": [
        *make_records(
            "order_id product_id product_name",
            ("odd-1", "PRODUCT90001", "o'neil 3RD-saw"),
            ("odd-1", " product90001\n", "O'NEIL 3rd-SAW"),
            ("shifted", "PRODUCT90003", None),
            ("odd-2", "PRODUCT90002", "line\r\nbreak"),
            ("odd-3", "PRODUCT90005", ""),
            ("odd-4", "P90001", 'a "quoted", name '),
            ("odd-5", "product-90001", "hyphen"),
            (None, "PRODUCT90001", "no order"),
            ("", "PRODUCT90004", "empty order id"),
            ("lost", "PRODUCT90001", "unknown order"),
            ("odd-1", "PRODUCT90001", "no price half"),
            file_no=900,
        ),
        {"file_no": 901},
    ],
    "line_item_prices": [
        *make_records(
            "order_id price quantity",
            ("odd-1", "2.675", "2pcs"),
            ("odd-1", " 2.68 ", "2 pieces"),
            ("odd-2", "free", "many"),
            ("odd-2", "1e2", None),
            ("odd-3", "-0.005", "2147483647"),
            ("odd-4", "99999999.995", "2.5kg"),
            ("odd-5", "$1", "2147483648"),
            (None, "+.5", "-3"),
            ("", None, ""),
            ("lost", "5.", "x4"),
            file_no=900,
        ),
        {"file_no": 902},
    ],
    "order_links": make_records(
        "order_id merchant_id staff_id",
        ("odd-1", "MERCHANT90001", "STAFF9000001"),
        ("odd-1", "MERCHANT90001", "STAFF9000001"),
        ("odd-2", "MERCHANT90001", "STAFF7777777"),
        ("odd-3", "M90001", "STAFF-42"),
        ("odd-3", "merchant-3", "STAFF9000002"),
        ("odd-4", None, None),
        (None, "MERCHANT90001", "STAFF9000001"),
        (None, None, None),
        (None, None, None),
        file_no=900,
    ),
    "order_delays": make_records(
        "order_id delay_in_days",
        ("odd-1", 3),
        ("odd-1", 3),
        ("odd-1", 2147483647),
        ("odd-2", -2),
        ("odd-3", -1),
        ("odd-3", None),
        ("only-delayed", 0),
        (None, None),
        (None, 4),
    ),
    "campaign_transactions": make_records(
        "order_id campaign_id transaction_date estimated_arrival availed",
        ("odd-1", "CAMPAIGN90001", "2021/3/4", "5days", None),
        ("odd-1", "CAMPAIGN90002", "2021/3/4", "5days", 0),
        ("odd-2", "CAMPAIGN77777", None, "soon", 2),
        ("odd-3", "CAMPAIGN90001", "2021-03-14", "-2days", 0),
        ("odd-4", None, "2031-01-01", "99999999999", 1),
        ("", "CAMPAIGN90001", "2019-12-31", "3-5 days", 1),
        ("only-marketed", "CAMPAIGN90001", "2023-05-05", "", 1),
        (None, None, None, None, None),
    ),
}
