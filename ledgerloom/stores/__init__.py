"""State persisted between runs: tables that accumulate crawl data, and the results published from them."""
