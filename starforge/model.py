"""Declarative description of a star schema.

A :class:`StarModel` names the fact, its dimensions, which columns each
dimension keeps and which of them a type-1 update may overwrite.  The
operators read these specs instead of hard-coding column lists, so a new
star only needs a new model.

``ORDER_STAR`` is the order-processing star this library ships with: the
``fato_pedidos`` fact over customers, shippers, employees, suppliers,
products and categories.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension of the star.

    name          table name, e.g. ``dim_clientes``
    natural_key   key column as it appears in the fact and the dimension
    surrogate_key integer key column assigned by the warehouse
    source        current-snapshot table the attributes come from
    source_key    key column in ``source``
    attributes    (dimension column, source column) pairs, in output order
    tracked       attributes a type-1 update overwrites when they change
    derived       extra columns computed from attributes (name -> kind);
                  the only kind is ``full_name``
    label         short entity name used in reject reports
    """

    name: str
    natural_key: str
    surrogate_key: str
    source: str
    source_key: str
    attributes: tuple[tuple[str, str], ...]
    tracked: tuple[str, ...]
    derived: tuple[tuple[str, str], ...] = ()
    label: str = ""

    @property
    def attribute_names(self) -> list[str]:
        return [a for a, _ in self.attributes] + [d for d, _ in self.derived]

    @property
    def member_columns(self) -> list[str]:
        """Columns of a silver member table: natural key, then attributes."""
        return [self.natural_key] + self.attribute_names

    @property
    def untracked(self) -> list[str]:
        return [c for c in self.attribute_names if c not in self.tracked]


@dataclass(frozen=True)
class FactSpec:
    """The fact table: carried columns, dimension keys and measures.

    ``followers`` are (column, columns that follow from it) pairs: an order's
    product decides its supplier, category and stock.  They change without the
    order, so the warehouse keeps them beside the fact, once per value.
    """

    name: str
    carried: tuple[str, ...]
    natural_keys: tuple[str, ...]
    measures: tuple[str, ...]
    incremental_column: str
    load_time_column: str = "dtCarga"
    followers: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def source_columns(self) -> list[str]:
        """Silver columns, and those that others follow from."""
        return self.silver_columns + [c for c, _ in self.followers if c not in self.silver_columns]

    @property
    def silver_columns(self) -> list[str]:
        return list(self.carried) + list(self.natural_keys) + list(self.measures)


@dataclass(frozen=True)
class StarModel:
    fact: FactSpec
    dimensions: tuple[DimensionSpec, ...]
    # Order in which the gold fact carries surrogate keys.
    key_order: tuple[str, ...] = field(default=())
    # Order in which the flattened export lists dimension attributes.
    flatten_order: tuple[str, ...] = field(default=())

    def dimension(self, name: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    def by_natural_key(self, key: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.natural_key == key:
                return d
        raise KeyError(key)

    @property
    def gold_key_dimensions(self) -> list[DimensionSpec]:
        names = self.key_order or tuple(d.name for d in self.dimensions)
        return [self.dimension(n) for n in names]

    @property
    def flatten_dimensions(self) -> list[DimensionSpec]:
        names = self.flatten_order or tuple(d.name for d in self.dimensions)
        return [self.dimension(n) for n in names]

    @property
    def gold_fact_columns(self) -> list[str]:
        """Gold fact layout: carried columns, measures, then surrogate keys."""
        return (
            list(self.fact.carried)
            + list(self.fact.measures)
            + [d.surrogate_key for d in self.gold_key_dimensions]
        )

    @property
    def gold_followers(self) -> dict[str, list[str]]:
        """The fact's followers with surrogate keys in place of natural keys; a product's own surrogate key follows too."""
        surrogates = {d.natural_key: d.surrogate_key for d in self.gold_key_dimensions}
        found = {}
        for key, columns in self.fact.followers:
            found[key] = [surrogates.get(c, c) for c in columns] + [surrogates[c] for c in (key,) if c in surrogates]
        return found


CUSTOMERS = DimensionSpec(
    name="dim_clientes",
    natural_key="customer_id",
    surrogate_key="id_dim_clientes",
    source="customers",
    source_key="customer_id",
    attributes=(
        ("company_name", "company_name"),
        ("contact_name", "contact_name"),
        ("phone", "phone"),
        ("fax", "fax"),
        ("city", "city"),
    ),
    tracked=("company_name", "contact_name", "phone", "fax"),
    label="customer",
)

SHIPPERS = DimensionSpec(
    name="dim_entregadores",
    natural_key="shipper_id",
    surrogate_key="id_dim_entregadores",
    source="shippers",
    source_key="shipper_id",
    attributes=(("company_name_shipper", "company_name"), ("phone_shipper", "phone")),
    tracked=("company_name_shipper", "phone_shipper"),
    label="shipper",
)

EMPLOYEES = DimensionSpec(
    name="dim_funcionarios",
    natural_key="employee_id",
    surrogate_key="id_dim_funcionarios",
    source="employees",
    source_key="employee_id",
    attributes=(
        ("first_name", "first_name"),
        ("last_name", "last_name"),
        ("city", "city"),
        ("region", "region"),
        ("postal_code", "postal_code"),
        ("country", "country"),
    ),
    tracked=("city", "region", "postal_code", "country"),
    derived=(("full_name", "full_name"),),
    label="employee",
)

SUPPLIERS = DimensionSpec(
    name="dim_fornecedores",
    natural_key="supplier_id",
    surrogate_key="id_dim_fornecedores",
    source="suppliers",
    source_key="supplier_id",
    attributes=(
        ("company_name", "company_name"),
        ("contact_name", "contact_name"),
        ("contact_title", "contact_title"),
        ("city", "city"),
        ("region", "region"),
        ("postal_code", "postal_code"),
        ("country", "country"),
        ("phone", "phone"),
        ("fax", "fax"),
    ),
    tracked=("city", "region", "postal_code", "country", "phone", "fax", "contact_name", "contact_title"),
    label="supplier",
)

PRODUCTS = DimensionSpec(
    name="dim_produtos",
    natural_key="product_id",
    surrogate_key="id_dim_produto",
    source="products",
    source_key="product_id",
    attributes=(("product_name", "product_name"), ("discontinued", "discontinued"), ("list_price", "unit_price")),
    tracked=("product_name", "discontinued"),
    label="product",
)

CATEGORIES = DimensionSpec(
    name="dim_categorias",
    natural_key="category_id",
    surrogate_key="id_dim_categorias",
    source="categories",
    source_key="category_id",
    attributes=(("category_name", "category_name"),),
    tracked=("category_name",),
    label="category",
)

ORDER_FACT = FactSpec(
    name="fato_pedidos",
    carried=("order_id", "order_date"),
    natural_keys=("customer_id", "employee_id", "shipper_id", "product_id", "supplier_id", "category_id"),
    measures=(
        "shipped_date",
        "freight",
        "unit_price",
        "quantity",
        "discount",
        "units_in_stock",
        "units_on_order",
    ),
    incremental_column="order_date",
    followers=(
        ("ship_via", ("shipper_id",)),
        ("product_id", ("supplier_id", "category_id", "units_in_stock", "units_on_order")),
    ),
)

ORDER_STAR = StarModel(
    fact=ORDER_FACT,
    dimensions=(CUSTOMERS, SHIPPERS, EMPLOYEES, SUPPLIERS, PRODUCTS, CATEGORIES),
    key_order=("dim_clientes", "dim_entregadores", "dim_funcionarios", "dim_fornecedores", "dim_produtos", "dim_categorias"),
    flatten_order=("dim_clientes", "dim_produtos", "dim_fornecedores", "dim_funcionarios", "dim_entregadores", "dim_categorias"),
)

# The order in which reject reports list the dimensions a fact row failed.
REJECT_ORDER = ("dim_clientes", "dim_entregadores", "dim_funcionarios", "dim_fornecedores", "dim_produtos", "dim_categorias")

# Source tables the database ingest may copy: the ten names of the
# order-processing schema.
SOURCE_TABLE_ALLOWLIST = (
    "customers",
    "employees",
    "categories",
    "products",
    "suppliers",
    "orders",
    "shippers",
    "region",
    "territories",
    "order_details",
)
