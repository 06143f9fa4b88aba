SELECT tender_id, line_no, published_on, institution_id FROM scope
