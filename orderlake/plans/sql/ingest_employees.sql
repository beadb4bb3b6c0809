-- Accepted rows of the typed employees table.
WITH rows AS (SELECT DISTINCT * FROM employees),
ok AS (SELECT * FROM rows WHERE employeeid IS NOT NULL AND lastname IS NOT NULL AND firstname IS NOT NULL AND coalesce(length(rtrim(lastname)), 0) <= 20 AND coalesce(length(rtrim(firstname)), 0) <= 10 AND coalesce(length(rtrim(title)), 0) <= 30 AND coalesce(length(rtrim(titleofcourtesy)), 0) <= 25 AND coalesce(length(rtrim(address)), 0) <= 60 AND coalesce(length(rtrim(city)), 0) <= 15 AND coalesce(length(rtrim(region)), 0) <= 15 AND coalesce(length(rtrim(postalcode)), 0) <= 10 AND coalesce(length(rtrim(country)), 0) <= 15 AND coalesce(length(rtrim(homephone)), 0) <= 24 AND coalesce(length(rtrim(extension)), 0) <= 4 AND coalesce(length(rtrim(photopath)), 0) <= 255 AND (birthdate IS NULL OR (regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND try_strptime(birthdate, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL)) AND (hiredate IS NULL OR (regexp_full_match(hiredate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND try_strptime(hiredate, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL)))
SELECT employeeid, lastname, firstname, title, titleofcourtesy, CAST(strptime(birthdate, '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS birthdate, CAST(strptime(hiredate, '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS hiredate, address, city, region, postalcode, country, homephone, extension, CASE WHEN regexp_full_match(photo, '0x([0-9A-Fa-f]{2})*') THEN unhex(substr(photo, 3)) END AS photo, notes, reportsto, photopath FROM ok WHERE employeeid IN (SELECT employeeid FROM ok GROUP BY employeeid HAVING count(*) = 1)
