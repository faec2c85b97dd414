-- Drivers without code and dob.
SELECT driver_id, driver_ref, number, forename, surname, nationality FROM drivers
