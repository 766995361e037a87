"""Edge-case rows appended to the sample tables. All data, including the corrupted text, is synthetic."""

import math
import unicodedata
from datetime import date, datetime

DAY = date(2025, 3, 1)
LATER_DAY = date(2025, 9, 1)
NOON = datetime(2026, 5, 1, 12)
LATER_NOON = datetime(2026, 5, 2, 12)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
YEARLY_TABLE_TAG = '<table width="100%" border="0" cellspacing="0" cellpadding="0">'


def normalize_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


def add_row_numbers(*rows: tuple, start: int = 2**62) -> list[tuple]:
    return [(start + index, *row) for index, row in enumerate(rows)]


def statement_page(headings: list[str], *rows: tuple[str, ...]) -> str:
    header = "".join(f"<th>{heading}</th>" for heading in ["Chỉ tiêu", *headings])
    body = "".join(
        f'<tr><td class="col1">{label}</td>'
        + "".join(f'<td style="text-align: right">{amount}</td>' for amount in amounts)
        + "</tr>"
        for label, *amounts in rows
    )
    return f"{YEARLY_TABLE_TAG}<tr>{header}</tr>{body}</table>"


def news_item(link: str | None, title: str = "Tin", summary: str = "Tóm tắt") -> str:
    href = "" if link is None else f' href="{link}"'
    return (
        f'<div class="knswli"><a class="knswli-title"{href}>{title}</a>'
        f'<span class="knswli-time">01/05/2026 08:00</span><div class="knswli-sapo">{summary}</div></div>'
    )


_STATEMENT_LINES = add_row_numbers(
    ("ONE", "Doanh thu", "2023", "0.1", DAY),
    ("FLAT", "Giá vốn", "2023", "0.1", DAY),
    ("FLAT", "Lợi nhuận khác", "2023", "0.1", DAY),
    ("FLAT", "Lợi nhuận tài chính", "2023", "0.1", DAY),
    ("GAP", "Doanh thu", "2019", "100", DAY),
    ("GAP", "Tổng nợ", "2020", "-0", DAY),
    ("GAP", "Doanh thu", "2023", "150", LATER_DAY),
    ("GAP", "Lợi nhuận sau thuế", "2023", "-5.", LATER_DAY),
    ("gap", normalize_nfd("TỔNG TÀI SẢN LƯU ĐỘNG"), " 2023  ", "(.5)", DAY),
    ("GAP ", normalize_nfd("Doanh thú"), "2023", "7", DAY),
    ("", "Vốn chủ sở hữu", "1000", "9" * 400, DAY),
    ("", 'Tổng nợ, "gộp"\r\n\\', "9999", "1e400", DAY),
    (
        "LONG",
        "chú thích " * 500 + normalize_nfd(f"Nợ ngắn hạn NĂM{NO_BREAK_SPACE} 2021"),
        "2021",
        "1d",
        DAY,
    ),
    ("NONE", None, None, None, DAY),
    ("NONE", "", "", "", DAY),
    ("NONE", "Doanh thu năm 20", "0999", f"{NO_BREAK_SPACE}+1,2e-3\n", DAY),
    ("NONE", "Doanh thu", "2023\n", ", 5", DAY),
    ("NONE", "Doanh thu", "２０２３", "１２", DAY),
) + add_row_numbers(("ONE", "Doanh thu", "2023", "3", DAY), start=-(2**63))

_COMPANIES = add_row_numbers(
    ("GAP", 'Công ty "Đầu tư" & Xây_dựng,\r\n\\ - 7 ', "HNX", "", math.nan, DAY),
    ("GAP", None, "UPCOM", None, None, DAY),
    ("ONE", f" {NO_BREAK_SPACE}\t", "HOSE", "Unknown", math.inf, DAY),
    ("FLAT", "", "HOSE", " Điện", -0.0, LATER_DAY),
    ("gap", normalize_nfd("ĐƯỜNG SẮT"), "HNX", "#1", 1e-7, DAY),
    ("", "&", "HOSE", "null", 1e300, DAY),
    (None, '"', "HOSE", "\\", 2.0, DAY),
)

_FILINGS = add_row_numbers(
    ("GAP", "31/03/2024", None, "5₫", "0", "0₫"),
    ("GAP", "2024-03-31", f"₫ 1,000{NO_BREAK_SPACE}", "600", "10", None),
    ("GAP", "2024-06-30", "x", None, "50", "50"),
    ("GAP", "2024-02-30", "1", "1", "1", "1"),
    ("GAP", "2024-3-31", "1", "1", "1", "1"),
    ("GAP", "2024-03-31 ", "1", "1", "1", "1"),
    ("NONE", "29/02/2024", None, "", "NaN", "Infinity"),
    ("ONE", "2024-03-31", "100", "50", "10", "1"),
)

_NEWS = [
    ("ONE", "a", "01/02/2024 03:04", "b", "", -2.0, DAY),
    ("ONE", "a", "2024-02-29 23:59:59", "b", None, 0.0, DAY),
    ("ONE", None, "01/02/2024 03:04", None, "u", 2.0, DAY),
    ("GAP", "a", "31/02/2024 03:04", "b", "u", math.inf, DAY),
    ("GAP", "a", "2024-03-10 02:30:00", "b", "u", math.nan, DAY),
    ("NONE", "a", "2024-02-01T03:04:05", "b", "u", 9.0, DAY),
    ("NONE", "a", "1/2/2024 03:04", "b", "u", -9.0, DAY),
    ("NONE", "a", "01/02/2024 25:00", "b", "u", None, DAY),
]

_RESPONSES = add_row_numbers(
    *(
        ("https://finance.example/api", NOON, body)
        for body in (
            '{"Success": true, "Data": [{"Symbol": "GAP", "TradeCenterId": 2}, {}, {"Symbol": "gap", "Price": 3}]}',
            ' {"Data": [{"symbol": "X", "Symbol": "NEW", "CompanyName": null, "Extra": [1]}], "Success": true}\n',
            '{"Success": true, "Data": [{"Symbol": "CUT"}, {"Symbol": "OF',
            '{"Success": true, "Data": [{"Symbol": "TAIL"}]} <!-- cached -->',
            '{"Success": true, "Data": [{"Symbol": "TWO"}]}, {"Success": true}',
            '[{"Success": true, "Data": [{"Symbol": "LIST"}]}]',
            "{'Success': true, 'Data': [{'Symbol': 'QUOTE'}]}",
            '{"success": true, "Data": [{"Symbol": "CASE"}]}',
            '{"Success": true}',
            "null",
            "",
        )
    )
)

_STATEMENT_PAGES = (
    (
        "GAP",
        NOON,
        statement_page(
            ["Năm 2022", "Xu hướng", "<b>Năm</b> 2023"],
            ("Doanh thu", "1,000", "x", "9"),
        ),
    ),
    ("GAP", LATER_NOON, statement_page(["Năm 2022", "Năm "], ("Doanh thu", "1", "2"))),
    (
        "gap",
        NOON,
        statement_page(
            [normalize_nfd("Năm&nbsp;2023(đã soát)")], ("", "5"), ("Tổng nợ", " - ")
        ),
    ),
    (
        "NEW",
        NOON,
        f"<!-- {statement_page(['Năm 1999'], ('x', '1'))} -->"
        + statement_page([], ("Tổng nợ", "1")),
    ),
    (
        "NEW",
        NOON,
        statement_page(["Năm 2023"], ("Tổng <i>nợ</i>", "1e3"), ("Tổng nợ", "2 < 3"))[
            :-18
        ],
    ),
    (
        "NEW",
        NOON,
        YEARLY_TABLE_TAG + "</table>" + statement_page(["Năm 2023"], ("Tổng nợ", "1")),
    ),
)
_OVERVIEW_PAGE = (
    "<table><tr><td>Giá\r\nmở</td><td><table><tr><td>P/E</td><td>1,0.5</td></tr></table></td></tr>"
    "<tr><td>ĐĂNG\nNHẬP</td><td>1</td></tr><tr><td>EPS</td><td>Hãy đăng nhập</td></tr>"
    "<tr><td> </td><td>1</td></tr><tr><td>Một ô</td></tr></br></td><tr><TD>Cuối</TD><td>7"
)
_NEWS_PAGES = (
    (
        "GAP",
        NOON,
        news_item("../a?x=1&amp;y=2", "Cũ")
        + news_item(None)
        + news_item("#top", "", " a <b>b</b>c "),
    ),
    (
        "GAP",
        LATER_NOON,
        news_item("../a?x=1&amp;y=2", "Mới") + news_item("../a?x=1&amp;y=2", "Lặp lại"),
    ),
    (
        "NEW",
        NOON,
        '<h1 class="main title"></h1><div class=revenue>1,5</div><div class="knswli">',
    ),
    ("gap", NOON, '<h1 class="title">Không có tin</h1><div class="knswli-sapo"></div>'),
)
_PAGES = add_row_numbers(
    *(
        (
            symbol,
            "statement",
            f"https://finance.example/du-lieu/hnx/{symbol.lower()}.chn",
            fetched_at,
            body,
        )
        for symbol, fetched_at, body in _STATEMENT_PAGES
    ),
    (
        "GAP",
        "overview",
        "https://finance.example/du-lieu/upcom/gap.chn",
        NOON,
        _OVERVIEW_PAGE,
    ),
    *(
        (
            symbol,
            "news",
            f"https://finance.example/doanh-nghiep/{symbol}/tin-doanh-nghiep",
            fetched_at,
            body,
        )
        for symbol, fetched_at, body in _NEWS_PAGES
    ),
)

_FILES = {
    "raw/financial_data_ODD.csv": (
        f'{BYTE_ORDER_MARK}\r\n"value",metric,year,crawled_date\r\n\r\n" 1,0 ","a ""b""\r\n\nc\\",2023,2024-02-30\n'
        '""\n \n,,0999\n,,20233,2024-1-1,surplus\n5" disk,x, 2023,2024-01-31'
    ),
    "raw/financial_data_EMPTY.csv": "",
    "raw/financial_data_O-D.csv": "metric\nx\n",
    "raw/news_ODD.csv": 'title,symbol,summary\n"'
    + 'dài, ""rất""\n' * 20_000
    + '",OTHER\n',
    "raw/financial_statements_ODD.csv": 'date,assets\n31/12/2020,"₫1,000"\n2020-13-01,1d\n',
    "unscaled/ODD.csv": "2021,2021,0999,,2020,2021\nrevenue, 1e2 ,1,1,inf,5\n,1\nrevenue,7,7,7,7\n x\ntotal_debt,-.5",
    "unscaled/NOYEAR.csv": ",year\nrevenue,1\n",
    "unscaled/NOROW.csv": ",2020\n,1\n",
    "processed/processed_ODD.csv": "x,2021,2020,2021,2020\nroa,1,nan,3\nroa,9,9,9,9\n,1\n",
    "processed/processed_SAME.csv": ",2020,2020,2020,2020\nroa,1,2,3,4\n",
    "processed/processed_SWAP.csv": ",2020,2021,2021,2020\nroa,1,2,3,4\n",
    "processed/processed_BARE.csv": "x\nroa\n",
    "display/processed/ODD_processed.csv": ",roe,other,revenue\n2020-01-01, -inf ,1,inf\n2020,nan,1,Infinity\n,1e3",
    "display/metrics/ODD_metrics.json": '{"roa": NaN, "roe": -Infinity, "revenue": 3, "equity": null}',
    "display/trends/ODD_trends.json": '{"years": ["2020", "2021"], "roa": [NaN, Infinity], "roe": []}',
    "display/metrics/KEY_metrics.json": '\n{"unknown": {"a": 1}}\n',
    "display/trends/KEY_trends.json": "{ }",
    "display/metrics/TAIL_metrics.json": '{"roa": 1}}',
    "display/trends/TAIL_trends.json": '[{"years": []}]',
}

EDGE_CASE_ROWS = {
    "statement_lines": _STATEMENT_LINES,
    "companies": _COMPANIES,
    "simple_statements": _FILINGS,
    "news_articles": _NEWS,
    "cluster_labels": add_row_numbers(
        ("ONE", None),
        ("ONE", 1),
        ("FLAT", -7),
        ("GAP", 2),
        ("GAP", 0),
        ("LONG", 2**31 - 1),
    ),
    "listing_responses": _RESPONSES + _RESPONSES[:1],
    "raw_pages": _PAGES + _PAGES,
    "archive_files": [(path, content, NOON) for path, content in _FILES.items()],
}
