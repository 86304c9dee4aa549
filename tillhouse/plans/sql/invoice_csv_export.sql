SELECT * FROM nds_invoice
