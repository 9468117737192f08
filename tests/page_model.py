"""Unoptimized pure-Python reference implementation of the page queries, using a full DOM tree per page.

It shares no code with the library and provides the expected results for differential tests.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from statistics import fmean

from tests.support import read_table_rows

FIELDS = (
    "mark_model complectation modification year dealer price_with_discount price_no_discount with_nds link "
    "condition in_stock services tags photos"
)
DETAIL_FIELDS = (
    "mark model complectation price body volume power transmission engine_type drive year color vin condition run "
    "in_stock"
)
DISCOUNTS = {
    "trade_in": "В трейд-ин",
    "credit": "В кредит",
    "insurance": "С каско",
    "max_discount": "Максимальная",
}
CATEGORY_COLUMNS = "region goods_type type_of_vehicle body_type url"


class Node:
    """An HTML element. A node without a tag is a null object for a missing element, so lookups can be chained."""

    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.content = []

    def __bool__(self):
        return self.tag is not None

    def __getitem__(self, name):
        return self.attributes.get(name)

    @property
    def children(self):
        return [part for part in self.content if isinstance(part, Node)]

    @property
    def text(self):
        return (
            "".join(
                part if isinstance(part, str) else part.text for part in self.content
            )
            if self
            else None
        )

    def walk(self):
        for child in self.children:
            yield child
            yield from child.walk()

    def all(self, selector):
        """Return all descendants that match the selector.

        Supported forms: ``tag.class``, ``tag~class substring``, ``tag@data-marker``, ``tag=itemprop`` and ``tag#id``.
        """
        tag, operator, value = re.fullmatch(r"(\w*)([.~@=#]?)(.*)", selector).groups()
        predicate = {
            "": lambda node: True,
            ".": lambda node: value in (node["class"] or "").split(),
            "~": lambda node: value in (node["class"] or ""),
            "@": lambda node: node["data-marker"] == value,
            "=": lambda node: node["itemprop"] == value,
            "#": lambda node: node["id"] == value,
        }[operator]
        return [
            node for node in self.walk() if tag in ("", node.tag) and predicate(node)
        ]

    def one(self, selector):
        return next(iter(self.all(selector)), Node())


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node("document")
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        node = Node(tag, attributes, self.open)
        self.open.content.append(node)
        if tag not in ("meta", "img", "br", "input", "link", "hr"):
            self.open = node

    def handle_endtag(self, tag):
        if tag == self.open.tag:
            self.open = self.open.parent

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.content.append(data)


def default(value, fallback):
    return fallback if value is None else value


def number(text, limit=10**18):
    digits = re.sub("[^0-9]", "", text or "")
    return int(digits) if 0 < len(digits) <= 18 and int(digits) < limit else None


def round_to_kopecks(price):
    return Decimal(str(price)).quantize(Decimal(".01"), ROUND_HALF_UP)


def get_absolute_url(node):
    return None if node["href"] is None else "https://b.example" + node["href"]


def pick(row, columns):
    return {name: row.get(name) for name in columns.split()}


def group_rows(rows: Iterable[dict], key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_total_count(tree):
    if total := tree.one("@page-title/count"):
        return number(total.text)
    return (
        0
        if tree.one("@search-filters/submit-button").text == "Показать объявления"
        else None
    )


def parse_rubrics(tree):
    for row in tree.all("@popular-rubricator/links/row"):
        anchor = row.one("a@popular-rubricator/link")
        count = re.search(
            "[0-9]+([ \u00a0\u2009][0-9]+)*",
            row.one("@popular-rubricator/count").text or "",
        )
        yield anchor.text, get_absolute_url(anchor), number(count[0]) if count else 0


def cards(tree):
    return tree.one("div.ListingCars_outputType_list").all("div.ListingItem")


def find_local_items(tree):
    return tree.one("~items-items").all("div@item")


def parse_card_offer(card, page_url):
    title = card.one("a.ListingItemTitle__link")
    year = card.one(".ListingItem__year")
    mileage = card.one(".ListingItem__kmAge").text
    prices = [price.text for price in card.all(".ListingItem__price")]
    columns = card.all(".ListingItemTechSummaryDesktop__column")
    cells = [
        [cell.text for cell in column.all(".ListingItemTechSummaryDesktop__cell")]
        for column in columns
    ]
    if title["href"] is None or not year or mileage is None or not prices:
        return {}
    try:
        trim = cells[1][1] if "new" in title["href"] else ""
        modification = " / ".join(cells[0])
        if page_url.split("/")[4:5] == ["cars"]:
            modification = (
                "/".join([cells[0][2], cells[0][0], cells[0][1], cells[1][0]])
                .replace("/", " / ")
                .lower()
            )
    except IndexError:
        return {}
    place_block = card.one(".ListingItem__placeBlock")
    css_classes = "\n".join(
        node["class"] or "" for node in (place_block, *place_block.walk())
    )
    service_patterns = {
        "премиум": "IconSvg_(vas-premium|vas-icon-top-small|name_SvgVasIconTopSmall)",
        "поднятие в поиске": "IconSvg_(vas-icon-fresh|name_SvgVasIconFresh)|MetroListPlace__content ",
    }
    more_photos = card.one(".BrazzersMore__text")
    return dict(
        mark_model=title.text,
        complectation=trim,
        modification=modification,
        year=year.text,
        dealer=card.one(".ListingItem__salonName").text or "",
        price_with_discount=prices[0],
        price_no_discount=prices[:2][-1],
        with_nds="да" if card.one(".ListingItem__withNds") else "нет",
        link=title["href"],
        condition=(
            next(iter(re.findall("[0-9]+", mileage)), None)
            if "км" in mileage
            else mileage
        ),
        in_stock=default(card.one(".ListingItem__stock").text, "В наличии").replace(
            "\u00a0", " "
        ),
        services=" | ".join(
            name
            for name, pattern in service_patterns.items()
            if re.search(pattern, css_classes)
        ),
        tags=" | ".join(badge.text for badge in card.all(".Badge")),
        photos=(
            number(more_photos.text, 2**31)
            if more_photos
            else len(card.all(".Brazzers__page"))
        ),
    )


def item_offer(item):
    title = item.one("h3=name")
    price = item.one("@item-price")
    anchor = item.one("a=url")
    if not (title and price and anchor):
        return {}
    params = item.one("@item-specific-params").text or ""
    condition, modification = (
        [*params.split(","), ""][:2] if "моточас" in params else ("новый", params)
    )
    badge = default(item.one("~SnippetBadge-title").text, "На заказ")
    digits = re.sub("[^0-9]", "", price.text)
    return dict(
        mark_model=title.text.split(",")[0],
        modification=modification.lower(),
        year=title.text.split(",")[-1],
        dealer=item.one("~iva-item-sellerInfo").one("p").text or "",
        with_nds="да" if "с НДС" in price.text else "нет",
        link=get_absolute_url(anchor),
        condition=condition,
        in_stock="В наличии" if "В наличии" in badge else badge,
        photos=number((anchor["title"] or "").partition("»")[2], 2**31),
        **dict.fromkeys(
            ["price_text", "price_with_discount", "price_no_discount"], digits
        ),
        **dict.fromkeys(["complectation", "services", "tags"], ""),
    )


def parse_ad_status(page):
    tree = page["tree"]
    if page["html"] is None:
        return "failed"
    if "404" in (tree.one("title").text or ""):
        return "not_found"
    if any("Такой страницы" in heading.text for heading in tree.all("h1")):
        return "no_such_page"
    return (
        "withdrawn"
        if any(
            "Объявление снято с публикации" in span.text for span in tree.all("span")
        )
        else "live"
    )


def parse_ad_offer(page):
    tree = page["tree"]

    def get_field(label):
        rows = [span.parent for span in tree.all("span") if label in span.text]
        return rows[0].text.replace(f"{label}: ", "") if rows else None

    heading = tree.one("h1=name").text
    price = tree.one("~style-price-value-main")
    dealer = tree.one("~style-seller-info-name").one("a").text
    condition = tree.one("~style-newLabel").text
    power = next(
        iter(re.findall(r"(?s)\((.*?)\)", get_field("Модификация") or "")), None
    )
    parts = [get_field("Тип кузова"), default(get_field("Объём двигателя"), "0"), power]
    parts += [
        get_field("Тип двигателя"),
        get_field("Коробка передач"),
        get_field("Привод"),
    ]
    if None in (
        heading,
        price.text,
        dealer,
        condition,
        get_field("Год выпуска"),
        *parts,
    ):
        return {}
    parts[0] = parts[0].replace("-дверный", " дв.")
    gallery = tree.one("~images-preview-previewWrapper")
    return dict(
        mark_model=heading.split(",")[0]
        + " "
        + (get_field("Поколение") or "").split("(")[0].strip(" "),
        complectation=get_field("Комплектация"),
        modification="/".join(parts).replace("/", " / ").lower(),
        year=get_field("Год выпуска"),
        dealer=dealer,
        price_with_discount=price.text,
        price_no_discount=price.one("span")["content"],
        with_nds="нет",
        link=page["url"],
        condition=condition,
        in_stock=default(tree.one("~CardBadge-title").text, "На заказ"),
        services="",
        tags="",
        photos=len(gallery.children) if gallery else 1,
    )


def parse_full_ad(page):
    tree, link = page["tree"], page["url"]
    label_classes = {
        "CardInfoGroupedRow__cellTitle",
        "CardInfoRow__cell",
        "CardDiscountList__itemName",
    }
    labels = [
        node
        for node in tree.walk()
        if label_classes & set((node["class"] or "").split())
    ]

    def get_field(label_text):
        for label in labels:
            if label_text in label.text:
                siblings = [*label.parent.children, Node()]
                return siblings[siblings.index(label) + 1].text
        return None

    def get_sale_attribute(key, expected_type):
        try:
            attribute = json.loads(tree.one("#sale-data-attributes")["data-bem"])[
                "sale-data-attributes"
            ][key]
        except (ValueError, TypeError, KeyError):
            return None
        return attribute if type(attribute) is expected_type else None

    engine = get_field("Двигатель") or ""
    litres = engine.split(" ")[0]
    description_node = tree.one(".CardDescriptionHTML")
    lines = [
        {"span": node.text, "br": "\n"}.get(node.tag, "")
        for node in description_node.walk()
    ]
    return dict(
        page,
        link=link,
        mark=get_sale_attribute("markName", str),
        model=get_sale_attribute("modelName", str),
        transmission=get_sale_attribute("transmission", str),
        engine_type=get_sale_attribute("engine-type", str),
        complectation=tree.one(".CardInfoGroupedRow__cellValue_complectationName").text,
        body=get_field("Кузов"),
        volume=(
            float(litres)
            if re.fullmatch(r"[0-9]+(\.[0-9]+)?", litres) and "электро" not in engine
            else None
        ),
        drive=get_field("Привод"),
        color=get_field("Цвет"),
        vin=get_field("VIN"),
        condition="новая" if "new" in link else "с пробегом" if "used" in link else "",
        run=number(get_field("Пробег")),
        in_stock=tree.one(".CardImageGallery__badges").text,
        description="".join(lines) if description_node else None,
        tags="|".join(badge.text for badge in tree.all(".CardDescription__badgesItem")),
        **{name: get_sale_attribute(name, int) for name in ("price", "power", "year")},
        **{name: number(get_field(label)) for name, label in DISCOUNTS.items()},
    )


def extract_ad_links(page):
    scrape, tree = page["scrape"], page["tree"]
    links = []
    if (
        scrape.get("job") == "request"
        and scrape["source"] == "b"
        and "avtomobili" in scrape["url"]
    ):
        links = [get_absolute_url(item.one("a=url")) for item in find_local_items(tree)]
    elif scrape.get("job") == "detail" and re.search("cabinet|agency", scrape["url"]):
        links = [
            row.one("a.OfferSnippetRoyalSpec__title")["href"]
            for row in tree.all("div.Listing__item")
        ]
    elif scrape.get("job") == "detail" and "diler" in scrape["url"]:
        links = [card.one("a.ListingItemTitle__link")["href"] for card in cards(tree)]
    return [link for link in links if link is not None]


def get_next_page_url(page):
    tree = page["tree"]
    source = page["scrape"].get("source")
    if source == "a":
        link = tree.one(".ListingPagination__next")
        return (
            None if "Button_disabled" in (link["class"] or "").split() else link["href"]
        )
    url = get_absolute_url(tree.one("~styles-module-listItem_arrow_next").one("a"))
    if source != "b" or url is None or tree.one("~items-extraTitle"):
        return None
    return url if "localPriority=1" in url else url + "&localPriority=1"


class PageModel:
    """Reference model for the pages in one data folder.

    Each public method produces the expected rows for the query of the same name.
    """

    def __init__(self, folder):
        self._folder = folder
        scrapes = sorted(
            read_table_rows(folder, "scrapes"),
            key=lambda row: (row["captured_at"], row["scrape_id"]),
        )
        self._scrapes = {row["scrape_id"]: row for row in scrapes}
        self._latest = {
            (row["job"], row["source"], row["url"]): row["scrape_id"] for row in scrapes
        }
        self._list_fetches, self._ad_fetches = self._fetches(
            "list_pages"
        ), self._fetches("ad_pages")
        self._lists = dict(
            sorted(
                {
                    (page["scrape_id"], page["page_no"]): page
                    for page in self._list_fetches
                }.items()
            )
        )
        self._ads = {
            (page["scrape_id"], page["url"]): page for page in self._ad_fetches
        }
        self._pages_of = group_rows(
            self._lists.values(), lambda page: page["scrape_id"]
        )

    def _fetches(self, table):
        pages = sorted(
            read_table_rows(self._folder, table), key=lambda page: page["page_id"]
        )
        return [
            dict(
                p,
                tree=TreeBuilder(p["html"]).root,
                scrape=self._scrapes.get(p["scrape_id"], {}),
            )
            for p in pages
        ]

    def _first_tree(self, scrape_id):
        return self._lists.get((scrape_id, 1), {"tree": Node()})["tree"]

    def _scrapes_for(self, *jobs):
        return [scrape for scrape in self._scrapes.values() if scrape["job"] in jobs]

    def _active(self, table):
        return [
            task
            for task in read_table_rows(self._folder, table)
            if (task["active"] or "").lower() == "да"
        ]

    def _cards(self) -> Iterator[dict]:
        for page in self._lists.values():
            for card_no, card in enumerate(
                cards(page["tree"]) if page["scrape"].get("source") == "a" else [], 1
            ):
                offer = parse_card_offer(card, page["url"])
                yield dict(
                    offer,
                    page_id=page["page_id"],
                    card_no=card_no,
                    extract_ok=bool(offer),
                )

    def _full_ads(self):
        ads = [
            parse_full_ad(page)
            for page in self._ads.values()
            if page["scrape"].get("source") == "a"
        ]
        return sorted(ads, key=lambda ad: ad["page_id"])

    def card_offers(self):
        columns = "link mark_model complectation modification year dealer price_with_discount price_no_discount"
        return [
            pick(card, f"page_id card_no extract_ok {columns}")
            for card in self._cards()
        ]

    def card_extras(self):
        columns = "page_id card_no with_nds condition in_stock services tags photos"
        return [pick(card, columns) for card in self._cards() if card["extract_ok"]]

    def commercial_offers(self):
        columns = "mark_model modification year dealer price_text with_nds link condition in_stock photos"
        for scrape in self._scrapes_for("request"):
            if scrape["source"] == "b" and "avtomobili" not in scrape["url"]:
                for page in self._pages_of[scrape["scrape_id"]]:
                    for i, offer in enumerate(
                        map(item_offer, find_local_items(page["tree"])), 1
                    ):
                        yield dict(
                            page_id=page["page_id"],
                            item_no=i,
                            extract_ok=bool(offer),
                            **pick(offer, columns),
                        )

    def ad_page_status(self):
        for fetches in group_rows(
            self._ad_fetches, lambda page: (page["scrape_id"], page["url"])
        ).values():
            yield dict(
                pick(fetches[-1], "page_id scrape_id url"),
                fetches=len(fetches),
                status=parse_ad_status(fetches[-1]),
            )

    def ad_page_offers(self):
        columns = "link mark_model complectation modification year dealer price_with_discount price_no_discount"
        for page in self._ads.values():
            if page["scrape"].get("source") == "b" and parse_ad_status(page) == "live":
                offer = parse_ad_offer(page)
                fields = pick(offer, f"{columns} condition in_stock photos")
                yield dict(page_id=page["page_id"], extract_ok=bool(offer), **fields)

    def list_page_links(self):
        for scrape_id, pages in list(self._pages_of.items()):
            links = [
                (page["page_no"], link)
                for page in pages
                for link in extract_ad_links(page)
            ]
            for link_no, (page_no, link) in enumerate(links, 1):
                yield dict(
                    scrape_id=scrape_id, link_no=link_no, page_no=page_no, link=link
                )

    def page_offers(self):
        for scrape in self._scrapes_for("request"):
            offers = []
            for page in self._pages_of[scrape["scrape_id"]]:
                if scrape["source"] == "a":
                    if page["page_no"] != 1 or not page["tree"].one(
                        ".ListingPopularMMM__itemName"
                    ):
                        offers += [
                            parse_card_offer(card, page["url"])
                            for card in cards(page["tree"])
                        ]
                elif "avtomobili" in scrape["url"]:
                    ad_pages = [
                        self._ads.get((scrape["scrape_id"], link))
                        for link in extract_ad_links(page)
                    ]
                    offers += [
                        parse_ad_offer(ad)
                        for ad in ad_pages
                        if ad and parse_ad_status(ad) == "live"
                    ]
                else:
                    offers += map(item_offer, find_local_items(page["tree"]))
            for arrival_seq, offer in enumerate(offers, 1):
                yield dict(
                    scrape_id=scrape["scrape_id"],
                    arrival_seq=arrival_seq,
                    **pick(offer, FIELDS),
                )

    def model_urls(self):
        for scrape in self._scrapes_for("request"):
            if scrape["source"] != "a" or (scrape["scrape_id"], 1) not in self._lists:
                continue
            links = self._first_tree(scrape["scrape_id"]).all(
                ".ListingPopularMMM__itemName"
            )
            query = "".join(scrape["url"].partition("?")[1:])
            urls = [
                link["href"].split("?")[0] + query
                for link in links
                if link["href"] is not None
            ]
            urls = [
                (
                    url
                    if "output_type" in url
                    else url + "?&"["?" in url] + "output_type=list"
                )
                for url in urls
            ]
            for model_no, url in enumerate(urls, 1) if urls else [(0, scrape["url"])]:
                is_commercial = url.split("/")[4:5] != ["cars"]
                yield dict(
                    scrape_id=scrape["scrape_id"],
                    model_no=model_no,
                    model_url=url,
                    commercial=is_commercial,
                )

    def crawl_frontier(self):
        frontier = {}
        for page in self._lists.values():
            for kind, url in [
                ("list", get_next_page_url(page)),
                *(("ad", link) for link in extract_ad_links(page)),
            ]:
                frontier.setdefault((page["scrape_id"], kind, url), page["page_no"])
        for kind, pages in (("list", self._lists), ("ad", self._ads)):
            for page in pages.values():
                if page["html"] is not None:
                    frontier.pop((page["scrape_id"], kind, page["url"]), None)
        for (scrape_id, kind, url), page_no in frontier.items():
            if url is not None:
                yield dict(
                    scrape_id=scrape_id, kind=kind, url=url, from_page_no=page_no
                )

    def scrape_coverage(self):
        for scrape in self._scrapes_for("request", "oil"):
            pages, first_tree = self._pages_of[scrape["scrape_id"]], self._first_tree(
                scrape["scrape_id"]
            )
            if scrape["source"] == "a":
                reported_count = number(
                    first_tree.one(".ButtonWithLoader__content").text
                )
                anchors = [
                    card.one("a.ListingItemTitle__link")
                    for page in pages
                    for card in cards(page["tree"])
                ]
            else:
                reported_count = parse_total_count(first_tree)
                anchors = [
                    item.one("a=url")
                    for page in pages
                    for item in find_local_items(page["tree"])
                ]
            scraped_count = len({anchor["href"] for anchor in anchors} - {None})
            yield dict(
                scrape_id=scrape["scrape_id"],
                pages=len(pages),
                failed_pages=sum(page["html"] is None for page in pages),
                stated=reported_count,
                found=scraped_count,
                coverage=scraped_count / reported_count if reported_count else None,
                is_short=(
                    None if reported_count is None else scraped_count < reported_count
                ),
            )

    def ad_details(self):
        return [pick(ad, f"page_id link {DETAIL_FIELDS}") for ad in self._full_ads()]

    def ad_sales_terms(self):
        return [
            pick(ad, f"page_id {' '.join(DISCOUNTS)} description tags")
            for ad in self._full_ads()
        ]

    def detail_export(self):
        columns = (
            "mark model complectation price body volume volume_text power transmission engine_type drive year color "
            "description vin trade_in credit insurance max_discount condition run tags in_stock"
        )
        links_by_scrape = group_rows(
            self.list_page_links(), lambda row: row["scrape_id"]
        )
        for task in self._active("detail_tasks"):
            start_urls = (task["links"] or "").split(", ")
            link_rows = [
                row
                for url in start_urls
                for row in links_by_scrape[self._latest.get(("detail", "a", url))]
            ]
            for row_no, row in enumerate(link_rows, 1):
                page = self._ads.get((row["scrape_id"], row["link"]))
                ad = parse_full_ad(page) if page else {}
                ad["volume_text"] = str(default(ad.get("volume"), "")).replace(".", ",")
                yield dict(
                    task_id=task["task_id"],
                    row_no=row_no,
                    link=row["link"],
                    **pick(ad, columns),
                )

    def discount_terms(self):
        latest_ads = {
            ad["link"]: ad for ad in self._full_ads() if ad["mark"] is not None
        }
        for (mark, model), ads in group_rows(
            latest_ads.values(), lambda ad: (ad["mark"], ad["model"])
        ).items():
            for kind in DISCOUNTS:
                amounts = [ad[kind] for ad in ads if ad[kind]]
                shares = [
                    ad[kind] / ad["price"]
                    for ad in ads
                    if ad[kind] and (ad["price"] or 0) > 0
                ]
                yield dict(
                    mark=mark,
                    model=model,
                    kind=kind,
                    ads=len(ads),
                    offering=len(amounts),
                    mean_amount=fmean(amounts) if amounts else None,
                    max_amount=max(amounts, default=None),
                    mean_share=fmean(shares) if shares else None,
                )

    def relisted_vins(self):
        latest_ads = {
            ad["link"]: ad
            for ad in self._full_ads()
            if re.fullmatch(" *[A-Za-z0-9]{17} *", ad["vin"] or "")
        }
        for vin, ads in group_rows(
            latest_ads.values(), lambda ad: ad["vin"].strip().upper()
        ).items():
            if len(ads) > 1:
                first, *_, last = sorted(
                    ads, key=lambda ad: (ad["fetched_at"], ad["page_id"])
                )
                prices = [ad["price"] for ad in ads if ad["price"] is not None]
                yield dict(
                    vin=vin,
                    links=len(ads),
                    first_link=first["link"],
                    last_link=last["link"],
                    min_price=min(prices, default=None),
                    max_price=max(prices, default=None),
                    price_change=(
                        None
                        if None in (first["price"], last["price"])
                        else last["price"] - first["price"]
                    ),
                )

    def oil_price_listing(self):
        for task in read_table_rows(self._folder, "oil_tasks"):
            pages = self._pages_of[self._latest.get(("oil", "b", task["url"]))]
            ads = [
                dict(
                    title=item.one("h3=name").text,
                    dealer=item.one("~iva-item-sellerInfo").one("p").text or "",
                    price=number(item.one("@item-price").text) or 0,
                    geo=item.one("~geo-root").text,
                    link=get_absolute_url(item.one("a=url")),
                    description=item.one("meta=description")["content"],
                )
                for page in pages
                for item in page["tree"].all("div@item")
            ]
            ads.sort(key=lambda ad: (ad["price"], ad["link"] is None, ad["link"]))
            for sort_rank, ad in enumerate(ads, 1):
                yield dict(task_id=task["task_id"], sort_rank=sort_rank, **ad)

    def oil_litre_prices(self):
        priced_ads = [
            ad
            for ad in self.oil_price_listing()
            if ad["price"] > 0 and ad["link"] is not None
        ]
        comparable_ads = []
        for ad, *_ in group_rows(
            priced_ads, lambda ad: (ad["task_id"], ad["link"])
        ).values():
            title = (ad["title"] or "").upper()
            grade = re.search("([0-9]+)W-?([0-9]+)", title)
            volume = re.search("([0-9]+([.,][0-9]+)?)[ \u00a0]?Л", title)
            if grade and volume and (litres := float(volume[1].replace(",", "."))):
                ad.update(
                    grade=f"{grade[1]}W-{grade[2]}",
                    litres=litres,
                    litre_price=ad["price"] / litres,
                )
                comparable_ads.append(
                    pick(ad, "task_id link grade litres price litre_price")
                )
        for ads in group_rows(
            comparable_ads, lambda ad: (ad["task_id"], ad["grade"])
        ).values():
            ads.sort(key=lambda ad: (round_to_kopecks(ad["litre_price"]), ad["link"]))
            yield from (dict(ad, grade_rank=rank) for rank, ad in enumerate(ads, 1))

    def category_totals(self):
        for task in self._active("category_tasks"):
            scrape_id = self._latest.get(("category", "b", task["url"]))
            total = parse_total_count(self._first_tree(scrape_id))
            yield dict(
                pick(task, f"task_id {CATEGORY_COLUMNS}"),
                scrape_id=scrape_id,
                total_count=total,
            )

    def category_count_report(self):
        for task in self.category_totals():
            for row_no, (mark, _, count) in enumerate(
                parse_rubrics(self._first_tree(task["scrape_id"])), 1
            ):
                report_row = dict(task, row_no=row_no, mark=mark, mark_count=count)
                yield pick(
                    report_row,
                    f"task_id row_no mark mark_count {CATEGORY_COLUMNS} total_count",
                )

    def oversized_categories(self):
        for page in self._lists.values():
            total = parse_total_count(page["tree"])
            if page["scrape"].get("job") == "category" and (total or 0) > 5000:
                by_url = group_rows(
                    (rubric for rubric in parse_rubrics(page["tree"]) if rubric[1]),
                    lambda rubric: rubric[1],
                )
                for name, url, count in [rows[0] for rows in by_url.values()] or [
                    (None, None, None)
                ]:
                    subcategory = dict(
                        sub_url=url,
                        sub_name=name,
                        sub_count=count,
                        split_again=(count or 0) > 5000,
                    )
                    yield dict(
                        pick(page, "page_id scrape_id url"),
                        total_count=total,
                        **subcategory,
                    )

    def category_split_tree(self):
        for scrape in self._scrapes_for("category"):
            trees = {
                page["url"]: page["tree"]
                for page in reversed(self._pages_of[scrape["scrape_id"]])
            }
            level = {scrape["url"]: None}
            seen = {scrape["url"]}
            depth = 0
            while level:
                next_level = {}
                for url, parent in sorted(level.items()):
                    tree = trees.get(url, Node())
                    total = parse_total_count(tree)
                    children = {child for _, child, _ in parse_rubrics(tree) if child}
                    state = (
                        "unknown"
                        if total is None
                        else "leaf" if total <= 5000 else "truncated"
                    )
                    if state == "truncated" and children:
                        state = "split"
                        next_level.update(dict.fromkeys(children - seen, url))
                        seen |= children
                    category_node = dict(
                        scrape_id=scrape["scrape_id"],
                        url=url,
                        depth=depth,
                        parent_url=parent,
                    )
                    yield dict(category_node, total_count=total, state=state)
                level, depth = next_level, depth + 1

    def category_trend(self):
        for url, scrapes in group_rows(
            self._scrapes_for("category"), lambda scrape: scrape["url"]
        ).items():
            snapshots = []
            for scrape in scrapes:
                tree = self._first_tree(scrape["scrape_id"])
                counts = {
                    name: count
                    for name, _, count in reversed(list(parse_rubrics(tree)))
                    if name is not None
                }
                if parse_total_count(tree) is not None:
                    snapshots.append((scrape, parse_total_count(tree), counts))
            for mark in {mark for _, _, counts in snapshots for mark in counts}:
                previous_count = None
                for scrape, total, counts in snapshots:
                    count = counts.get(mark, 0)
                    yield dict(
                        scrape_id=scrape["scrape_id"],
                        mark=mark,
                        url=url,
                        captured_at=scrape["captured_at"],
                        mark_count=count,
                        total_count=total,
                        share=count / total if total and count is not None else None,
                        change=(
                            None
                            if None in (count, previous_count)
                            else count - previous_count
                        ),
                    )
                    previous_count = count

    def stream_category_totals(self):
        category_pages = [
            page
            for page in self._list_fetches
            if page["scrape"].get("job") == "category"
        ]
        for url, pages in group_rows(category_pages, lambda page: page["url"]).items():
            fetches = [
                (page["fetched_at"], page["page_id"], parse_total_count(page["tree"]))
                for page in pages
            ]
            valid_fetches = [fetch for fetch in fetches if fetch[2] is not None]
            fetched_at, _, total = max(valid_fetches, default=(None, None, None))
            peak = max((fetch[2] for fetch in valid_fetches), default=None)
            counts = dict(
                readings=len(valid_fetches), failures=len(fetches) - len(valid_fetches)
            )
            yield dict(
                url=url,
                total_count=total,
                fetched_at=fetched_at,
                peak_count=peak,
                **counts,
            )

    def stream_link_fetch_match(self):
        successful_fetches = (
            page for page in self._ad_fetches if page["html"] is not None
        )
        fetches_by_key = group_rows(
            successful_fetches, lambda page: (page["scrape_id"], page["url"])
        )
        for page in self._list_fetches:
            for link in set(extract_ad_links(page)):
                ads = fetches_by_key[page["scrape_id"], link]
                delays = [
                    (
                        (ad["fetched_at"] - page["fetched_at"]).total_seconds(),
                        ad["page_id"],
                    )
                    for ad in ads
                ]
                matches = sorted(match for match in delays if 0 <= match[0] <= 3600)
                delay, ad_page_id = (
                    (int(matches[0][0]), matches[0][1]) if matches else (None, None)
                )
                match_fields = dict(
                    matches=len(matches), ad_page_id=ad_page_id, delay_seconds=delay
                )
                yield dict(list_page_id=page["page_id"], link=link, **match_fields)


PAGE_QUERIES = [name for name in vars(PageModel) if not name.startswith("_")]
