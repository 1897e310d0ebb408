SELECT * FROM $customer_table
