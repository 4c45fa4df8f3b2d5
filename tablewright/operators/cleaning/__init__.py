"""Rule-based cleaning.

`steps` defines the individual operators and `rules` selects the ones each column needs. `fitting` profiles a
table and applies the rules column by column; `model` applies the fitted result to any batch or streaming DataFrame.
"""
