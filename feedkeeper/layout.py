"""Feed layouts: where a header-plus-items XML feed keeps its fields.

A layout is plain data. Every operator takes one, so the same code reads any
feed whose payload is a root element with a header block, a flight (or other
parent) block and repeated item blocks, and whose rows are upserted by a key.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedLayout:
    """Describes one XML message feed and the table it loads.

    Attributes:
        open_marker / close_marker: literal text around the payload inside the
            outer message envelope.
        header_block, header_fields: the block under the root holding the
            message header, and its field elements in stored order.
        parent_block, parent_fields: the block holding the parent record (a
            flight leg for the crew feed).
        item_block, item_element, item_fields: repeated item entries, found as
            ``<item_block><item_element>...`` under the root.
        item_unstored: item fields that are read but never stored; the parent
            block's field of the same name is stored instead where it exists.
        exclude: item entries whose fields equal all these values exactly are
            dropped before storing.
        key: the stored columns that identify a target row.
    """

    open_marker: str
    close_marker: str
    header_block: str
    header_fields: tuple[str, ...]
    parent_block: str
    parent_fields: tuple[str, ...]
    item_block: str
    item_element: str
    item_fields: tuple[str, ...]
    item_unstored: tuple[str, ...]
    exclude: dict[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    # Column names are the element names in lower case.
    @property
    def header_columns(self) -> list[str]:
        return [f.lower() for f in self.header_fields]

    @property
    def parent_columns(self) -> list[str]:
        return [f.lower() for f in self.parent_fields]

    @property
    def item_columns(self) -> list[str]:
        return [f.lower() for f in self.item_fields]

    @property
    def stored_item_fields(self) -> list[str]:
        return [f for f in self.item_fields if f not in self.item_unstored]

    @property
    def stored_item_columns(self) -> list[str]:
        return [f.lower() for f in self.stored_item_fields]

    @property
    def text_columns(self) -> list[str]:
        """The stored text columns of the target table, in table order."""
        return self.header_columns + self.parent_columns + self.stored_item_columns

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.text_columns if c not in self.key]

    @property
    def table_columns(self) -> list[str]:
        return self.text_columns + ["create_time", "update_time"]


# The crew-roster feed: payloads sit in a CDATA section of the outer message;
# the five SysInfo header fields, the twelve FlightInfo fields and the 27
# PolitInfo fields of every CrewInfo block are read as text, in this order.
CREW_LAYOUT = FeedLayout(
    open_marker="<TopicData><![CDATA[",
    close_marker="]]></TopicData>",
    header_block="SysInfo",
    header_fields=(
        "MessageSequenceID", "ServiceType", "MessageType", "SendDateTime", "CreateDateTime",
    ),
    parent_block="FlightInfo",
    parent_fields=(
        "Flight_Id", "Mm_Leg_Id", "Flight_Date", "Carrier", "Flight_No", "Departure_Airport",
        "Arrival_Airport", "Crew_Link_Line", "Ac_Type", "Flight_Flag", "Op_Time", "Weather_Standard",
    ),
    item_block="CrewInfo",
    item_element="PolitInfo",
    item_fields=(
        "Flight_Id", "Fxw_Id", "Org_Code", "Post", "Prank", "Staff_Code", "Staff_Name",
        "Eng_Surname", "Eng_Name", "License_No", "Operate", "FirstLaunch", "Board_Card_No",
        "Passport_Code", "Visa_Code", "Sex", "Birthday", "Nationality", "Mobile_Tel", "P_Code",
        "Id_No", "Rank_No", "Rank_Name", "Rec_Id", "Fjs_Order", "Ts_Flag", "Op_Time",
    ),
    # Read but not stored: the entry's own flight id and op time (the flight's
    # are stored), and the first-launch flag.
    item_unstored=("Flight_Id", "FirstLaunch", "Op_Time"),
    # Ride-along entries ("flight-task ride-along") are never stored.
    exclude={"Rank_No": "S004", "Rank_Name": "航班任务搭机", "Fjs_Order": "0"},
    key=("messagesequenceid", "flight_id", "mm_leg_id", "id_no"),
)
