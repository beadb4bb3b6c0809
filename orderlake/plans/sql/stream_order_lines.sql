-- Distinct order lines with price, quantity and discount present.
SELECT DISTINCT orderid, productid, CAST(unitprice AS DECIMAL(12,2)) AS unitprice, quantity,
       CAST(discount AS DECIMAL(12,2)) AS discount
FROM order_details
WHERE unitprice IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
