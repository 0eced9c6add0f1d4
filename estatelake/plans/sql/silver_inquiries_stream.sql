SELECT * FROM s_inquiries
