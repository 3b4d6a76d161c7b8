"""Making the warehouse's tables available to SQL."""

from starmill.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Give the session a view of the current version of each table, and return their names.

    A view has its table's name without the namespace, as in `fact_flights`. The quarantine holds
    tables named after others, so its views begin with `quarantine_`.
    """
    views = []
    for name, table in warehouse.tables().items():
        namespace, _, own_name = name.partition(".")
        views.append(
            f"{namespace}_{own_name}" if namespace == "quarantine" else own_name
        )
        table.read().createOrReplaceTempView(views[-1])
    return views
