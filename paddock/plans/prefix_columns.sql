-- Drivers with role-prefixed id and names.
SELECT driver_id AS oldest_driver_id, driver_ref, number, code, forename AS oldest_forename, surname AS oldest_surname, dob, nationality FROM drivers
