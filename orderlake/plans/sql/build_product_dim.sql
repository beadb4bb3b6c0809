-- Key, name, list price and stock of every product.
SELECT productid, productname, CAST(unitprice AS DECIMAL(12,2)) AS unitprice, unitsinstock FROM products
