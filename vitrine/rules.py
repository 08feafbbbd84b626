"""Business constants: placeholders, price tiers, product classes, defaults.

Every value the offer rules depend on (placeholder texts, tier bounds and
labels, class words, switch-off values, formats) is stated here once, in
plain text, so that the column rules stay parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text put in a card field when the listing card lacks that element:
# product, brand, sale price, original price.
PRODUCT_PLACEHOLDER = "Nome não encontrado"
BRAND_PLACEHOLDER = "Marca não encontrada"
PRICE_PLACEHOLDER = "Preço indisponível"
ORIGINAL_PLACEHOLDER = "Original não disponível"

# Price tiers: upper bounds (exclusive) and their labels; anything else,
# a NULL price included, takes the last label. Both spellings are intended.
TIER_BOUNDS = (2000, 10000)
TIER_LABELS = ("Pouco Luxoso", "Luxoso", "Muito Luxuoso")

# Product classes: the first rule whose text occurs (case-sensitively)
# anywhere in the product name wins; no match gives the default class.
CLASS_RULES = (
    ("Jaqueta", "Jaqueta"),
    ("Blazer", "Blazer"),
    ("Camisa", "Camisa"),
    ("Colete", "Colete"),
)
DEFAULT_CLASS = "Diferentes"

# Comparison of a price with its batch mean.
ABOVE_MEAN = "Alta"
NOT_ABOVE_MEAN = "Baixa"

# Dashboard switch-off values of the tier and brand filters.
ALL_TIERS = "Todos"
ALL_BRANDS = "Todas"

# Default of the class column in the serving SQL table.
SERVING_CLASS_DEFAULT = "Sem Classificação"

# Text layout of processing times in CSV files and the serving table.
BATCH_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"

# Card field selectors: value of the data-component attribute of the <p>
# element holding each field on a listing card.
CARD_FIELD_COMPONENTS = {
    "products": "ProductCardDescription",
    "brands": "ProductCardBrandName",
    "prices": "PriceFinal",
    "originals": "PriceOriginal",
}

# Number of largest savings shown by the savings chart.
TOP_SAVINGS_K = 50
# Number of rows in a processing preview.
PREVIEW_ROWS = 20
# Whisker reach of the box plots, in interquartile ranges.
WHISKER_IQR = 1.5
# A delivery is late when it lands more than this many hours after its run.
LATE_AFTER_HOURS = 24


@dataclass(frozen=True)
class Selection:
    """A dashboard filter selection.

    ``classes``: product classes to keep; empty keeps all.
    ``tier``: price tier to keep; ``ALL_TIERS`` keeps all.
    ``brand``: exact brand text to keep; ``ALL_BRANDS`` keeps all.
    ``pct_lo``/``pct_hi``: inclusive discount percent range, always applied.
    """

    classes: tuple[str, ...] = field(default_factory=tuple)
    tier: str = ALL_TIERS
    brand: str = ALL_BRANDS
    pct_lo: float = 0
    pct_hi: float = 100


DEFAULT_SELECTION = Selection()
# The headline figures: jackets and blazers at 30% to 70% off.
HEADLINE_SELECTION = Selection(classes=("Jaqueta", "Blazer"), pct_lo=30, pct_hi=70)
