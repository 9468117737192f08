"""Small edge-case input tables with nulls, ties, duplicates and boundary values.

All data, including the malformed pages and the contacts, is synthetic. Values are sampled from
low-cardinality sets, so that nearly every pair of rows shares a value in some column.
"""

import html
import json
import random
from datetime import timedelta

from tests.support import make_timestamp

DEALERS = [
    "Own",
    "Own",
    "Own",
    "Rival",
    "Rival",
    "RIVAL ",
    "Третий",
    "Сеть Меридол",
    "Рынок",
    "😀",
    "\uffee",
    "",
    None,
]
PRICES = [
    *["100 000 ₽", "от 100\u00a0000", "110000", "120000", "95000", "90 000", "0105000"]
    * 4,
    *[
        "9999",
        "10000",
        "999999999",
        "1000000000",
        "1 000 000 – 2 000 000",
        "1" * 19,
        "0" * 14 + "50000",
    ],
    *["1", "", "по запросу", "١٢٣٤٥", None],
]
VARIANTS = {
    "mark_model": [
        *["Velmora Taro II"] * 10,
        "Velmora Taro",
        "Velmora Taron II",
        "",
        None,
    ],
    "complectation": [*["Base"] * 6, "", "", None, "empty", "Я"],
    "modification": [
        *["1.6 л / a"] * 6,
        "1.6\u00a0л\u2009 / a",
        "1.6\u00a0л / a",
        "",
        None,
    ],
    "year": [*["2023"] * 12, " 2023 ", "02023", "2023\n", "б/г", "1234567890", None],
}
STOCK = ["В наличии", "В наличии", "В наличии", "В пути", "На заказ", "в наличии", None]
LISTS = ["", None, "премиум", "a | a |  | b ", " | ", 'x, "y";\nz\r\n\\']
REGIONS = [
    "Мирогдан",
    "Мирогдан",
    "Мирогдан",
    "Юг / область",
    "Юг _ область",
    "007",
    "",
    None,
]
DISCOUNTS = ["В трейд-ин", "В кредит", "С каско", "Максимальная"]
ACTIVE = ["да", "да", "да", "да", "Да", "ДА", "да ", "нет", None]

CAR_SEARCH_A = "https://a.example/north/cars/aro/all/"
TRUCK_SEARCH_A = "https://a.example/north/trucks/aro/?radius=1?"
CAR_SEARCH_B = "https://b.example/north/avtomobili/aro"
TRUCK_SEARCH_B = "https://b.example/north/spetstehnika/aro"
DEALER_LISTS = [
    "https://cabinet.a.example/1",
    "https://agency.a.example/diler",
    "https://a.example/diler/cars/1",
    "x",
]
CATEGORIES = [f"/category/{name}" for name in "abcdefg"]
OIL_SEARCHES = ["https://b.example/masla", "https://b.example/masla?q=1"]
AD_PATHS = ["/new/1", "/new/2?a=1&b=2", "/used/3", "/used/4", "/other/5"]


class RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def several(self, factory, max_count):
        return "".join(factory() for _ in range(self.randint(0, max_count)))

    def tag(self, name, content="", chance=0.93, **attributes):
        """Render an HTML element with shuffled attributes with probability ``chance``, else an empty string."""
        attrs = {
            key.strip("_").replace("_", "-"): value
            for key, value in attributes.items()
            if value is not None
        }
        start = name + "".join(
            f' {key}="{html.escape(attrs[key])}"'
            for key in self.sample(list(attrs), len(attrs))
        )
        markup = f"<{start}>" if name == "meta" else f"<{start}>{content}</{name}>"
        return markup if self.random() < chance else ""

    def div(self, classes, content="", chance=0.93):
        return self.tag(
            "div",
            content,
            chance,
            class_=self.pick(classes, f"x {classes}", f"{classes} y"),
        )

    def href(self, host=""):
        return self.pick(*[host + path for path in AD_PATHS * 2], None)

    def page(self, body, title="Список"):
        noise = """<script>t='<div class="ListingItem" data-marker="item">'</script><!-- <h1>Такой страницы</h1> -->"""
        document = f"<html><head><title>{title}</title>{noise}</head><body>{body}</body></html>"
        return self.pick(*[document] * 12, None, "")

    def card(self):
        def render_column(*cells):
            content = "".join(
                self.div("ListingItemTechSummaryDesktop__cell", cell, 0.97)
                for cell in cells
            )
            return self.div("ListingItemTechSummaryDesktop__column", content, 0.97)

        icon = self.pick(
            "IconSvg_vas-premium",
            "IconSvg_name_SvgVasIconFresh",
            "MetroListPlace__content",
            "Plain",
        )
        parts = [
            self.tag(
                "a",
                "Aro <b>One</b>",
                0.97,
                class_="ListingItemTitle__link",
                href=self.href("https://a.example"),
            ),
            render_column("1.6 л\u2009/\u2009Бензин", "Автомат", "Седан")
            + render_column("Передний", self.pick("Base", "A &amp; B")),
            self.div(
                "ListingItem__price",
                self.pick("от 1&nbsp;000&nbsp;000 ₽", "900 000", ""),
            ),
            self.div("ListingItem__price", "1 100 000", 0.5)
            + self.div("ListingItem__withNds", chance=0.3),
            self.div("ListingItem__year", self.pick("2023", " 2023")),
            self.div("ListingItem__kmAge", self.pick("Новый", "45 000 км", "км")),
            self.div("ListingItem__stock", "В&nbsp;пути", 0.5),
            self.div("ListingItem__salonName", self.pick("Own", "Rival"), 0.8),
            self.div(
                "ListingItem__placeBlock",
                self.div(icon) + self.div("IconSvg_vas-icon-fresh", chance=0.2),
            ),
            self.several(lambda: self.div("Badge", self.pick("Гарантия", "")), 2)
            + self.div("Badges", "no"),
            self.div(
                "BrazzersMore__text", self.pick("Ещё 1 2 фото", "Ещё", "9" * 11), 0.5
            ),
            self.several(lambda: self.div("Brazzers__page", "<img>"), 3),
        ]
        return self.div("ListingItem", "".join(parts))

    def list_page_a(self):
        def render_cabinet_row():
            title = self.tag(
                "a",
                class_="OfferSnippetRoyalSpec__title",
                href=self.href("https://a.example"),
            )
            return self.div("Listing__item", title)

        def render_model_link():
            href = self.pick(
                CAR_SEARCH_A + "?from=top", TRUCK_SEARCH_A, "/output_type", None
            )
            return self.tag(
                "a", "One", 0.5, class_="ListingPopularMMM__itemName", href=href
            )

        next_classes = self.pick(
            "ListingPagination__next", "Button_disabled ListingPagination__next"
        )
        return self.page(
            self.several(render_model_link, 3)
            + self.div(
                "ButtonWithLoader__content",
                self.pick("Предложений: 3", "1 0", "0", "нет"),
            )
            + "".join(
                self.div("ListingCars_outputType_list", self.several(self.card, 6))
                for _ in range(2)
            )
            + self.several(render_cabinet_row, 4)
            + self.tag(
                "a", class_=next_classes, href=self.pick(CAR_SEARCH_A, "next", None)
            )
        )

    def item(self):
        titles = [
            "Aro One, 2023",
            "Aro,x, 2020",
            "Масло 5w30, 4 л",
            "5W-30 0,5\u00a0л",
            "10w40 1.2.5л",
            "5w30 0 л",
        ]
        params = self.pick("120 моточасов, Кузов, ещё", "5 моточасов", "Кузов 5, М3")
        seller = self.tag("p", self.pick("Own", "Rival")) + self.tag("p", "Компания")
        parts = [
            self.tag(
                "meta",
                itemprop="description",
                content_=self.pick('a > "b";\nc', "", None),
            ),
            self.tag(
                "a",
                itemprop="url",
                href=self.href(),
                title=self.pick("«A 1» 2 фото»3", "A 1", "«A»", None),
            ),
            self.tag("h3", self.choice(titles), itemprop="name"),
            self.tag(
                "p",
                self.pick("<b>2&nbsp;000 ₽</b> с НДС", "250 ₽", "нет"),
                data_marker="item-price",
            ),
            self.tag("p", params, 0.8, data_marker="item-specific-params"),
            self.div(
                "SnippetBadge-title-q", self.pick("В наличии у дилера", "В пути"), 0.6
            ),
            self.div("geo-root-q", " Север "),
            self.div("iva-item-sellerInfo-q", seller, 0.8),
        ]
        return self.tag("div", "".join(parts), data_marker="item")

    def list_page_b(self):
        def render_rubric():
            href = self.pick(*CATEGORIES, None)
            count = self.pick("1 234 567", "12 шт., 3", "5  001", "нет", "9" * 19)
            anchor = self.tag(
                "a",
                self.pick("Aro", "Bex", "Cor", ""),
                data_marker="popular-rubricator/link",
                href=href,
            )
            counter = self.tag("span", count, data_marker="popular-rubricator/count")
            return self.tag(
                "div", anchor + counter, data_marker="popular-rubricator/links/row"
            )

        total = self.pick(*["5&nbsp;001", "70000"] * 3, "5000", "3", "много")
        next_link = self.tag(
            "a", href=self.pick("/masla?localPriority=1", "/masla?p=2", None)
        )
        return self.page(
            self.tag("span", total, 0.85, data_marker="page-title/count")
            + self.tag(
                "button",
                self.pick("Показать объявления", "Найти"),
                data_marker="search-filters/submit-button",
            )
            + self.several(render_rubric, 4)
            + self.tag(
                "div",
                self.several(self.item, 6),
                1,
                class_="items-items-q",
                data_marker="catalog-serp",
            )
            + self.pick(
                "",
                self.div("items-extraTitle-q", chance=1)
                + self.div("items-items-q", self.item()),
            )
            + self.div("styles-module-listItem_arrow_next-q", next_link)
        )

    def ad_page_a(self):
        sale_attributes = {
            "markName": self.pick("Aro", "Aro", "Aro", 5),
            "modelName": self.pick("One", "One", None, {"a": 1}),
            "price": self.pick(1_000_000, 900_000, 0, "5", 1.5),
            "power": self.pick(150, True, [1]),
            "transmission": "AUTO",
            "engine-type": 'Бензин "92"',
            **self.pick({"year": 2023}, {"seller": {"year": 1999}}),
        }
        sale_json = json.dumps({"sale-data-attributes": sale_attributes})
        fields = {
            "Кузов": " седан",
            "Привод": "",
            "Цвет": "<a>синий</a>",
            "Двигатель": self.pick(
                "2 л",
                "1.60 л / бензин",
                "150 кВт / электро",
                "1,6 л",
                "1.6&nbsp;л",
                "3.5",
            ),
            "VIN": self.pick(
                "ABCDEFGH123456789",
                " abcdefgh123456789 ",
                "ABCDEFGH123456780",
                "ABC**************",
            ),
            "Пробег": self.pick("10 000 км", "нет"),
            **{label: self.pick("до 5 000", "0", "—") for label in DISCOUNTS},
        }
        label_class = self.pick(
            "CardInfoGroupedRow__cellTitle",
            "CardInfoRow__cell",
            "CardDiscountList__itemName",
        )
        rows = [
            f"<p>{self.div(label_class, key + ':')} {self.div('v', value)}</p>"
            for key, value in fields.items()
        ]
        lines = self.several(
            lambda: self.pick(
                '<span>a; "b" &lt;<b>c</b> </span>', "<br>", "<br/>", "outside"
            ),
            5,
        )
        embedded_json = self.pick(
            *[sale_json] * 8, sale_json[:-9], sale_json + "x", "[]", None
        )
        return self.page(
            self.tag("div", id="sale-data-attributes", data_bem=embedded_json)
            + "".join(self.sample(rows, len(rows)))
            + self.div("CardInfoGroupedRow__cellValue_complectationName", "Base")
            + self.div("CardImageGallery__badges", "В наличии")
            + self.div("CardDescriptionHTML", lines, 0.8)
            + self.several(lambda: self.div("CardDescription__badgesItem", "Обмен"), 2)
        )

    def ad_page_b(self):
        fields = {
            "Год выпуска": "2023",
            "Поколение": self.pick(" II (2019—2024)", "II"),
            "Комплектация": "Base",
            "Модификация": self.pick(
                "1.6 (120 л.с.) (x)", "1.6 (120 л.с.)", "1.6 ()", "1.6"
            ),
            "Объём двигателя": "1.6 л",
            "Тип двигателя": "Газ/Бензин",
            "Коробка передач": "Автомат",
            "Привод": "Передний",
            "Тип кузова": "Внедорожник 5-дверный",
        }
        price = (
            self.tag("span", "1&nbsp;000&nbsp;000", content_=self.pick("1100000", None))
            + "<span> ₽</span>"
        )
        body = (
            self.tag("h1", self.pick("Aro One, 2023", "Aro One"), itemprop="name")
            + "".join(
                self.tag("li", f"<span>{label}: </span>{value}", 0.96)
                for label, value in fields.items()
            )
            + self.div("style-price-value-main-q", price)
            + self.div("style-newLabel-q", "Новый")
            + self.div("CardBadge-title-q", "В пути", 0.5)
            + self.div(
                "style-seller-info-name-q", self.tag("a", self.pick("Own", "Rival"))
            )
            + self.div(
                "images-preview-previewWrapper-q",
                self.several(lambda: "<li><img></li> <img>", 2),
                0.7,
            )
            + self.tag("h1", "Такой страницы нет", 0.07)
            + self.tag("span", "Объявление <b>снято</b> с публикации", 0.07)
        )
        return self.page(body, self.pick(*["Aro"] * 10, "№ 14045"))


def _generate_offer_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def make_variant():
        return {name: rng.choice(values) for name, values in VARIANTS.items()}

    def make_link():
        return f"ad-{rng.randrange(45)}"

    def make_amount():
        return rng.pick(*["5", "7", " 07 ", "900", "", " ", None] * 60, "1.5")

    def make_contact():
        return rng.pick(
            "",
            "автомобиль продан",
            "ошибка при получении номера",
            ' К-1, "2"\nё ₽😀',
            "К-2",
            "К-3",
        )

    offers = [
        dict(scrape_id=scrape_id, arrival_seq=seq)
        | rng.pick(*[dict] * 30, lambda **_: {})(
            **make_variant(),
            dealer=rng.choice(DEALERS),
            price_with_discount=rng.choice(PRICES),
            price_no_discount=rng.choice(PRICES),
            with_nds=rng.pick("да", "нет", None),
            link=rng.pick(*[make_link()] * 15, "", None),
            condition=rng.pick("Новый", "45000 км", None),
            in_stock=rng.choice(STOCK),
            services=rng.choice(LISTS),
            tags=rng.choice(LISTS),
            photos=rng.pick(1, 7, None),
        )
        for scrape_id in range(-2, 32)
        for seq in rng.sample(
            range(-70, 400), 400 if scrape_id == 5 else rng.pick(0, 1, 30, 40, 50, 60)
        )
    ]
    amount_columns = [
        "min_price_with_discount",
        "min_price_no_discount",
        "max_price",
        "stock",
        "for_order",
    ]
    ranges = [
        dict(
            make_variant(),
            range_id=i,
            task_id=rng.randrange(-1, 12),
            dealer=rng.choice(DEALERS),
            link=make_link(),
        )
        | {
            "year": rng.pick("2023", " 2023", "", None),
            **{name: make_amount() for name in amount_columns},
        }
        for i in range(300)
    ]
    fetches = [
        dict(
            fetch_id=i,
            link=make_link(),
            fetched_at=make_timestamp(rng.randint(8, 10)),
            page_title=rng.pick("Aro", "", "404", None),
            has_button=rng.pick(True, False, None),
            shown_contact=rng.pick(make_contact(), None),
        )
        for i in range(70)
    ]
    return {
        "offers_raw": offers + rng.choices(offers, k=150),
        "dealer_ranges": ranges,
        "collected": [
            dict(seq=seq, link=make_link(), contact=make_contact())
            for seq in rng.sample(range(99), 20)
        ],
        "lookup_fetches": fetches + fetches[:15],
    }


def _generate_page_tables(
    rng: RandomDataGenerator, scrapes: list[dict]
) -> dict[str, list[dict]]:
    list_pages, ad_pages = [], []
    for scrape in [*scrapes, dict(scrapes[0], scrape_id=-1)]:
        is_source_a = scrape["source"] == "a"
        is_category = scrape["job"] == "category"
        page_numbers = [*range(1, 9 if is_category else 4), 1, 2]
        for page_no in rng.sample(
            page_numbers, rng.pick(0, *[len(page_numbers) - 1] * 9)
        ):
            subcategory_url = "https://b.example" + rng.choice(CATEGORIES)
            url = subcategory_url if is_category and page_no > 1 else scrape["url"]
            markup = rng.list_page_a() if is_source_a else rng.list_page_b()
            fetched_at = make_timestamp(10, rng.pick(23.5, 24))
            list_pages.append(
                dict(
                    scrape, page_no=page_no, url=url, fetched_at=fetched_at, html=markup
                )
            )
        for path in rng.choices(
            AD_PATHS,
            k=9 if scrape["job"] == "detail" or scrape["url"] == CAR_SEARCH_B else 0,
        ):
            fetched_at = make_timestamp(10, 23.5) + timedelta(
                seconds=rng.pick(-1, 0, 1.5, 1800, 3600, 3600.5, 5400)
            )
            markup = rng.ad_page_a() if is_source_a else rng.ad_page_b()
            url = f"https://{scrape['source']}.example{path}"
            ad_pages.append(dict(scrape, url=url, fetched_at=fetched_at, html=markup))
    tables = {"list_pages": list_pages, "ad_pages": ad_pages}
    return {
        name: [dict(page, page_id=i) for i, page in enumerate(pages)]
        for name, pages in tables.items()
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = RandomDataGenerator(seed)

    def make_scrape(scrape_id, job, source, url):
        captured_at = make_timestamp(
            rng.pick(8, 9, 11, 12, 20, 23, 23, 31, 34), rng.pick(0, 0, 6, 23.999)
        )
        received_at = captured_at + timedelta(days=rng.pick(0, 0, 1, 6))
        filters = dict(region=rng.choice(REGIONS), mark=rng.pick("Aro", "Aro", None))
        search = dict(job=job, source=source, url=url)
        return dict(
            search | filters,
            scrape_id=scrape_id,
            captured_at=captured_at,
            received_at=received_at,
        )

    requests = [
        ("a", CAR_SEARCH_A),
        ("a", TRUCK_SEARCH_A),
        ("b", CAR_SEARCH_B),
        ("b", TRUCK_SEARCH_B),
    ]
    searches = [
        *[("request", source, url) for source, url in requests],
        *[("detail", "a", url) for url in DEALER_LISTS],
        *[("category", "b", "https://b.example" + path) for path in CATEGORIES[:3]],
        *[("oil", "b", url) for url in OIL_SEARCHES],
    ]
    page_scrapes = [
        make_scrape(100 + i, *search) for i, search in enumerate(searches * 3)
    ]
    scheduled_scrapes = [
        make_scrape(i, "scheduled", rng.pick("a", "a", "b"), f"search-{i % 3}")
        for i in range(24)
    ]
    scheduled_scrapes += [
        dict(row, scrape_id=24 + row["scrape_id"], source="b")
        for row in scheduled_scrapes[:8]
    ]

    def make_compare_task(task_id):
        source, url = (
            rng.choice(requests)
            if task_id >= 40
            else (rng.pick("a", "b"), f"search-{task_id % 4}")
        )
        site = rng.pick("Кар.тест", "картест") if source == "a" else "ДОСКА"
        return dict(
            task_id=task_id,
            job="request" if task_id >= 40 else "scheduled",
            active=rng.choice(ACTIVE),
            client=rng.pick(
                "Client", 'ГК "Север/Юг": 100%s', "../..", "я" * 300, "", None
            ),
            dealer_name=rng.pick(
                *DEALERS, "Own", " own", "Rivl", "Тртеий", "Somebody else"
            ),
            mark=rng.pick("Aro", None),
            site=rng.pick(*[site] * 12, "доска ", None),
            url=rng.pick(*[url] * 12, "", "x?localPriority", None),
            region=rng.choice(REGIONS),
            emails=rng.pick(
                f"c{task_id // 2}@x.example",
                f" a@x.example ,,B{task_id % 5}@x.example,",
                "",
                None,
            ),
        )

    def make_links():
        return rng.pick(
            *[", ".join(rng.choices(DEALER_LISTS, k=3))] * 5,
            ",".join(DEALER_LISTS),
            "",
            None,
        )

    category_urls = [*["https://b.example" + path for path in CATEGORIES[:4]] * 3, None]
    return {
        "scrapes": scheduled_scrapes + page_scrapes,
        "compare_tasks": [make_compare_task(task_id) for task_id in range(56)],
        "category_tasks": [
            dict(
                task_id=i,
                active=rng.choice(ACTIVE),
                region=rng.choice(REGIONS),
                url=url,
            )
            for i, url in enumerate(category_urls)
        ],
        "detail_tasks": [
            dict(task_id=n, active=rng.choice(ACTIVE), name="A/B", links=make_links())
            for n in range(10)
        ],
        "oil_tasks": [
            dict(task_id=i, url=url)
            for i, url in enumerate([*OIL_SEARCHES * 2, "", None])
        ],
        **_generate_offer_tables(rng),
        **_generate_page_tables(rng, page_scrapes),
    }
