-- Filing the offers by date changes what is read, and no row.
SELECT * FROM comparison_report
