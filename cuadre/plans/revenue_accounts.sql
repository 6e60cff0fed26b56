-- Revenue accounts of each ledger market.
SELECT * FROM (VALUES ('CR', '4110101'), ('CR', '4110102'), ('CR', '4110103'), ('CR', '4120101'),
                      ('CR', '4130101'), ('CR', '4130102'),
                      ('PA', '4-01-01'), ('PA', '4-01-02'), ('PA', '4-02-01'), ('PA', '4-03-05')) t(market, account)
