-- Plain and distinct counts of company names.
SELECT count(companyname) AS companies, count(DISTINCT companyname) AS distinct_companies FROM customers
