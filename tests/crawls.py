"""Synthetic pages, listing responses and initial tables for the store tests."""

import json
from datetime import date, datetime

from tests.odd_rows import DAY, NOON, news_item, add_row_numbers, statement_page


def statement(
    number: int, symbol: str, revenue: str, fetched=NOON, year: str = "2024"
) -> tuple:
    body = statement_page(
        [f"Năm {year}"], ("Doanh thu", revenue), ("Tổng tài sản", "100")
    )
    return number, symbol, "statement", "https://x/", fetched, body


def news_page(number: int, symbol: str, title: str, fetched=NOON) -> tuple:
    return (
        number,
        symbol,
        "news",
        "https://x/",
        fetched,
        f'<h1 class="title">{title}</h1>{news_item("/a", title)}',
    )


def make_listing_response(number: int, symbol: str, name: str, fetched=NOON) -> tuple:
    body = json.dumps(
        {"Success": True, "Data": [{"Symbol": symbol, "CompanyName": name}]}
    )
    return number, "https://x/", fetched, body


def make_statement_lines(
    symbol: str, revenue: str, year: str = "2023", day=DAY
) -> list[tuple]:
    return [
        (symbol, "Doanh thu", year, revenue, day),
        (symbol, "Tổng tài sản", year, "100", day),
    ]


def make_initial_tables(*entries: tuple[str, str, date]) -> dict[str, list[tuple]]:
    """Build rows for all four tables from ``(symbol, marker, day)`` entries, tagged by the numeric marker string."""
    lines = [
        line
        for symbol, marker, day in entries
        for line in make_statement_lines(symbol, marker, day=day)
    ]
    return {
        "companies": add_row_numbers(
            *(
                (symbol, marker, "HNX", None, None, day)
                for symbol, marker, day in entries
            )
        ),
        "statement_lines": add_row_numbers(*lines),
        "company_profiles": list(
            {
                symbol: (symbol, marker, *[None] * 6, day)
                for symbol, marker, day in entries
            }.values()
        ),
        "news_articles": [
            (symbol, marker, None, None, None, 1.0, day)
            for symbol, marker, day in entries
        ],
    }


def make_crawl_tables(*entries: tuple[str, str, datetime]) -> dict[str, list[tuple]]:
    """Build a listing response, a statement page and a news page for each ``(symbol, marker, fetched)`` entry."""
    return {
        "listing_responses": [
            make_listing_response(int(marker), symbol, marker, fetched)
            for symbol, marker, fetched in entries
        ],
        "raw_pages": [
            make_page(2 * int(marker) + offset, symbol, marker, fetched)
            for symbol, marker, fetched in entries
            for offset, make_page in enumerate((statement, news_page))
        ],
    }
