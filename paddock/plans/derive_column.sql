-- Drivers with birth year added and surname lower-cased.
SELECT driver_id, driver_ref, number, code, forename, lower(surname) AS surname, dob, nationality, year(dob) AS birth_year FROM drivers
