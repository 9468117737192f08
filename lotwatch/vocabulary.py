"""Constants and key columns shared by the source sites, task sheets and reports."""

# Key columns for a vehicle variant and for a group of competing offers within a scrape.
VARIANT = ("mark_model", "complectation", "modification", "year")
SCRAPE_VARIANT = ("scrape_id", *VARIANT)

# The two classifieds sites and their lowercase aliases in task sheets.
SOURCE_A = "a"
SOURCE_B = "b"
SITE_NAMES = {SOURCE_A: ("кар.тест", "картест"), SOURCE_B: ("доска",)}
SOURCE_B_HOST = "https://b.example"

# Scrape job types.
SCHEDULED_JOB = "scheduled"
REQUEST_JOB = "request"
CATEGORY_JOB = "category"
DETAIL_JOB = "detail"
OIL_JOB = "oil"

# Yes/no values in the "active" and VAT columns.
YES = "да"
NO = "нет"

# Vehicle availability statuses.
IN_STOCK = "В наличии"
IN_TRANSIT = "В пути"
TO_ORDER = "На заказ"

# Paid promotion services, and the delimiter for service and tag lists.
PREMIUM = "премиум"
SEARCH_BOOST = "поднятие в поиске"
LIST_SEPARATOR = " | "

# Placeholder dealer name that represents the whole market.
MARKET = "Рынок"

# Statuses recorded in place of a contact.
SOLD = "автомобиль продан"
LOOKUP_FAILED = "ошибка при получении номера"

# Workbook cell fill colors for client rows and for the price gaps of lower- and higher-priced competitors.
CLIENT_FILL = "DEE6EF"
CHEAPER_FILL = "E0C2CD"
DEARER_FILL = "DDE8CB"
FILLS = (CLIENT_FILL, CHEAPER_FILL, DEARER_FILL)
