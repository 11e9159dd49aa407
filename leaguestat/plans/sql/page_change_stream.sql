{changed_pages}
