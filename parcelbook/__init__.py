"""An order warehouse for a seller on the WB and Ozon marketplaces, built on PySpark."""
