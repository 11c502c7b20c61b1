"""Default load settings and seed currencies."""

DEFAULT_BASE = "USD"
DEFAULT_TARGETS = ("UZS", "RUB", "EUR", "GBP")
DEFAULT_BACKFILL_DAYS = 730
CALENDAR_BUFFER_DAYS = 30

# Code, name, symbol and country of the default base and targets.
SEED_CURRENCIES = (
    ("USD", "US Dollar", "$", "United States"),
    ("EUR", "Euro", "€", "Eurozone"),
    ("GBP", "British Pound", "£", "United Kingdom"),
    ("RUB", "Russian Ruble", "₽", "Russia"),
    ("UZS", "Uzbekistani Som", "лв", "Uzbekistan"),
)
