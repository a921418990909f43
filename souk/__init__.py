"""souk: marketplace analytics on Spark.

Loads the nine raw tables of an online marketplace (orders, customers,
items, products, sellers, payments, reviews, categories and coordinate
observations), curates them into a constraint-checked model, and offers
DataFrame operators for data-quality profiling, business reports,
dashboard marts, reconciliation checks, exploratory statistics and
rank-based hypothesis tests. Every operator is a function from DataFrames
to a DataFrame; nothing is collected to the driver.
"""

__all__ = ["catalog", "sources", "functions", "operators", "plans"]
